"""Readers and writers: JSON arrays, URL lists, text snapshots, warehouse tables, JDBC."""
