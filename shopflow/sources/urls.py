"""Fetching API URLs in parallel with a Python data source.

Each URL becomes part of an input partition; executors fetch their URLs (one
GET each, with a timeout, no paging, authentication or retry) and hand the
body text to Spark, which parses it in the JVM (see ``json_arrays``). An
unreachable URL, a timeout or a body that is not a JSON array fails the job.
``file://`` URLs work too.
"""

from __future__ import annotations

import json
import sys

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from ..session import shared_dir
from .json_arrays import explode_records

FORMAT = "shopflow_urls"
# Seconds to wait for each response.
TIMEOUT_SECONDS = 10.0


class UrlPartition(InputPartition):
    def __init__(self, urls: list[str]):
        self.urls = urls


class UrlListReader(DataSourceReader):
    def __init__(self, options: dict):
        self.urls = json.loads(options["urls"])
        self.timeout = float(options.get("timeout", TIMEOUT_SECONDS))
        self.per_partition = max(1, int(options.get("urlsPerPartition", 1)))

    def partitions(self):
        n = self.per_partition
        return [UrlPartition(self.urls[i : i + n]) for i in range(0, len(self.urls), n)]

    def read(self, partition: UrlPartition):
        import urllib.request

        for url in partition.urls:
            with urllib.request.urlopen(url, timeout=self.timeout) as response:
                body = response.read().decode("utf-8")
            yield (url, body)


class UrlListDataSource(DataSource):
    """``spark.read.format("shopflow_urls").option("urls", json_list).load()``."""

    @classmethod
    def name(cls) -> str:
        return FORMAT

    def schema(self) -> str:
        return "url string, body string"

    def reader(self, schema):
        return UrlListReader(self.options)


def fetch_bodies(
    spark: SparkSession,
    urls: list[str],
    timeout: float = TIMEOUT_SECONDS,
    urls_per_partition: int = 1,
) -> DataFrame:
    """One row per URL: the URL and its response body."""
    spark.dataSource.register(UrlListDataSource)
    return (
        spark.read.format(FORMAT)
        .option("urls", json.dumps(list(urls)))
        .option("timeout", str(timeout))
        .option("urlsPerPartition", str(urls_per_partition))
        .load()
    )


def read_url_records(
    spark: SparkSession,
    urls: list[str],
    schema: T.StructType,
    timeout: float = TIMEOUT_SECONDS,
    urls_per_partition: int = 1,
    fetch_once: bool = True,
) -> DataFrame:
    """Records of JSON array responses: ``url``, ``src_index`` and the fields.

    With ``fetch_once`` the bodies are fetched now and checkpointed into the
    session's checkpoint folder, so later actions on the result read the
    stored bodies instead of requesting every URL again.
    """
    bodies = fetch_bodies(spark, urls, timeout, urls_per_partition)
    if fetch_once:
        shared_dir(spark)
        bodies = bodies.checkpoint(eager=True)
    records = explode_records(bodies, "body", schema, "url", "url")
    fields = [f.name for f in schema.fields]
    return records.select("url", "src_index", *fields)


# Executors may lack this package: ship this module's functions and classes
# with each task instead of importing them there.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
