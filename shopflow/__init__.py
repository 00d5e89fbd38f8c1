"""shopflow: an online shop's extract-transform-load job and its reports on Spark.

Raw product, cart and user records (nested JSON from a REST API, or text
snapshots of it) are flattened, normalised, deduplicated and stamped with a
load time, loaded into warehouse tables, and summarised by a set of reports.
Every transform is a lazy ``DataFrame -> DataFrame`` function built from
Spark's own column expressions, so Catalyst plans it and the same code runs on
a laptop or a cluster.

Layout:

* ``functions``  -- ``Column -> Column`` helpers (text, numbers, times,
  Python-literal text).
* ``operators``  -- table transforms and reports over DataFrames.
* ``sources``    -- JSON arrays, URL lists, delimited-text snapshots,
  catalog and JDBC warehouse tables.
* ``plans``      -- the extract, transform and load stages, the direct job and
  the per-query entry points that read a folder of Parquet tables.
* ``streaming``  -- the cart stream jobs (Structured Streaming).
"""

__version__ = "0.1.0"
