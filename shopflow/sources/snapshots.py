"""Delimited-text snapshots of the raw and clean layers.

Snapshots are header-first CSV directories written in parallel (part files of
at most ``FILE_RECORDS`` records) and replaced as a whole. The dialect keeps text exactly:
quotes are doubled, values are quoted when needed, leading and trailing white
space is kept, and records may span lines. Such files can only be read whole, one
task each, so the bound on their records is what spreads a large table over tasks. Nested raw cells are stored as
Python-literal text that decodes back to the same value; timestamps keep
microseconds and, for instants, their UTC offset. Null is an empty field.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .. import schemas as S
from ..functions.literals import encode_literal
from ..operators.decode import decode_nested

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "encoding": "UTF-8",
}

# Records of one part file: some 100 MB of carts.
FILE_RECORDS = 500_000

READ_OPTIONS = {**CSV_OPTIONS, "enforceSchema": "false", "mode": "FAILFAST"}


def write_csv(df: DataFrame, path: str) -> None:
    """Write a header-first CSV snapshot, replacing any earlier one."""
    writer = df.write.mode("overwrite").options(**CSV_OPTIONS)
    writer.option("quoteAll", "true").option("maxRecordsPerFile", str(FILE_RECORDS)).csv(path)


def read_csv(
    spark: SparkSession, path: str, schema: T.StructType, multi_line: bool = True
) -> DataFrame:
    """Read a CSV snapshot with a declared schema (header names are checked).

    ``multi_line`` allows quoted values with line breaks, at the price of
    reading each file in one task; pass False for snapshots known to hold
    none, so large files split.
    """
    return (
        spark.read.options(**READ_OPTIONS)
        .option("multiLine", str(multi_line).lower())
        .schema(schema)
        .csv(path)
    )


def raw_text_schema(entity: str, extra: T.StructType | None = None) -> T.StructType:
    """Schema of a raw snapshot: the raw fields, nested ones as text, then extras."""
    nested = set(S.NESTED_COLUMNS[entity])
    fields = [
        T.StructField(f.name, T.StringType()) if f.name in nested else f
        for f in S.RAW_SCHEMAS[entity].fields
    ]
    return T.StructType(fields + (list(extra.fields) if extra else []))


def encode_nested(df: DataFrame, entity: str) -> DataFrame:
    """Nested columns of a raw frame as Python-literal text, column order kept."""
    nested = set(S.NESTED_COLUMNS[entity])
    return df.select(
        *[
            encode_literal(c).alias(c)
            if c in nested and not isinstance(df.schema[c].dataType, T.StringType)
            else F.col(c)
            for c in df.columns
        ]
    )


def write_raw_snapshot(df: DataFrame, path: str, entity: str) -> None:
    """Save a raw frame with its nested cells as literal text."""
    write_csv(encode_nested(df, entity), path)


def read_raw_snapshot(
    spark: SparkSession,
    path: str,
    entity: str,
    extra: T.StructType | None = None,
    multi_line: bool = True,
) -> DataFrame:
    """Read a raw snapshot with its declared schema and decode the nested cells."""
    text = read_csv(spark, path, raw_text_schema(entity, extra), multi_line)
    return decode_nested(text, entity)


def write_clean_snapshot(df: DataFrame, path: str) -> None:
    """Save a clean (flat) frame."""
    write_csv(df, path)


def read_clean_snapshot(
    spark: SparkSession, path: str, entity: str, multi_line: bool | None = None
) -> DataFrame:
    """Read a clean snapshot with the entity's clean schema.

    Tables without text columns (carts) hold no line breaks, so their files are split,
    unless ``multi_line`` says otherwise.
    """
    schema = S.CLEAN_SCHEMAS[entity]
    if multi_line is None:
        multi_line = any(isinstance(f.dataType, T.StringType) for f in schema.fields)
    return read_csv(spark, path, schema, multi_line)


def null_normalized(df: DataFrame) -> DataFrame:
    """NaN and empty text made null at every nesting level, for comparisons."""

    def norm(c: F.Column, dtype: T.DataType) -> F.Column:
        if isinstance(dtype, (T.DoubleType, T.FloatType)):
            return F.nanvl(c, F.lit(None).cast(dtype))
        if isinstance(dtype, T.StringType):
            return F.when(c == F.lit(""), F.lit(None).cast("string")).otherwise(c)
        if isinstance(dtype, T.StructType):
            fields = [norm(c[f.name], f.dataType).alias(f.name) for f in dtype.fields]
            return F.when(c.isNull(), F.lit(None).cast(dtype)).otherwise(F.struct(*fields))
        if isinstance(dtype, T.ArrayType):
            return F.transform(c, lambda x: norm(x, dtype.elementType))
        return c

    return df.select(*[norm(F.col(f.name), f.dataType).alias(f.name) for f in df.schema.fields])


def roundtrip_report(entity: str, written: DataFrame, read: DataFrame) -> DataFrame:
    """One row: rows written, rows read and the size of their multiset difference.

    Both sides are null-normalised and tagged as written or read; grouping by
    the whole row counts each distinct row on both sides, and the difference is
    the sum over rows of how much the two counts differ. One aggregation,
    combined map-side, instead of two set differences.
    """
    cols = written.columns
    a = null_normalized(written).withColumn("_side", F.lit(1))
    b = null_normalized(read.select(*cols)).withColumn("_side", F.lit(-1))
    per_row = (
        a.unionByName(b)
        .groupBy(*cols)
        .agg(
            F.count(F.when(F.col("_side") == 1, F.lit(1))).alias("_w"),
            F.count(F.when(F.col("_side") == -1, F.lit(1))).alias("_r"),
        )
    )
    return per_row.agg(
        F.coalesce(F.sum("_w"), F.lit(0)).cast("long").alias("rows_written"),
        F.coalesce(F.sum("_r"), F.lit(0)).cast("long").alias("rows_read"),
        F.coalesce(F.sum(F.abs(F.col("_w") - F.col("_r"))), F.lit(0)).cast("long").alias("mismatched"),
    ).select(F.lit(entity).alias("entity"), "rows_written", "rows_read", "mismatched")
