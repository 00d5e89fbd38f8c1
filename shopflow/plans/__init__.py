"""Stages, routes and jobs of (spark, data_dir), with the SQL that states their results."""
