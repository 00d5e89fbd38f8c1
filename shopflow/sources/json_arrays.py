"""JSON array responses: one array of records per file (or per URL body).

The REST API answers each request with one JSON array of objects. Each file is
read whole (``wholetext``), checked to be an array, parsed with the declared
schema in FAILFAST mode and exploded with the element's position, so every
record keeps where it came from (``src_file``, ``src_index``). Parsing stays in
the JVM; files are spread over tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def parse_json_array(body: Column, schema: T.StructType, what: str = "response") -> Column:
    """Array of ``schema`` structs from JSON array text; other text fails the job.

    ``from_json`` would wrap a lone object into a one-element array, so the
    text must start with ``[``. It would also ignore text after the array, so the
    text is parsed as the first of two arrays, where anything else in between is an
    error. Null elements, elements that are not objects, and malformed text fail the
    job too.
    """
    pair = F.from_json(
        F.concat(F.lit("["), body, F.lit(",[]]")),
        T.ArrayType(T.ArrayType(schema)),
        {"mode": "FAILFAST", "allowNonNumericNumbers": "false"},
    )

    def checked(arrays: Column) -> Column:
        whole = (F.size(arrays) == 2) & ~F.exists(F.get(arrays, F.lit(0)), lambda record: record.isNull())
        return F.when(whole, F.get(arrays, F.lit(0))).otherwise(
            F.raise_error(F.lit(f"{what} is not one JSON array of objects")).cast(T.ArrayType(schema))
        )

    return F.when(F.ltrim(body).startswith("["), F.get(F.transform(F.array(pair), checked), F.lit(0))).otherwise(
        F.raise_error(F.lit(f"{what} is not a JSON array")).cast(T.ArrayType(schema))
    )


def _untyped_text(kind: T.DataType) -> T.DataType:
    """The type with each text read as a variant, which remembers what the JSON value was."""
    if isinstance(kind, T.StructType):
        return T.StructType([T.StructField(f.name, _untyped_text(f.dataType)) for f in kind.fields])
    if isinstance(kind, T.ArrayType):
        return T.ArrayType(_untyped_text(kind.elementType))
    return T.VariantType() if isinstance(kind, T.StringType) else kind


def _typed_text(value: Column, kind: T.DataType) -> Column:
    """The value with its variants as text; a variant that holds anything else fails the job."""
    if isinstance(kind, T.StructType):
        fields = [_typed_text(value[f.name], f.dataType).alias(f.name) for f in kind.fields]
        return F.when(value.isNotNull(), F.struct(*fields))
    if isinstance(kind, T.ArrayType) and _untyped_text(kind) != kind:
        return F.transform(value, lambda item: _typed_text(item, kind.elementType))
    if isinstance(kind, T.StringType):
        is_text = F.schema_of_variant(value).isin("STRING", "VOID")
        wrong = F.raise_error(F.lit("a text field holds a JSON value that is no text")).cast("string")
        return F.when(value.isNull(), None).when(is_text, F.variant_get(value, "$", "string")).otherwise(wrong)
    return value


def explode_records(
    df: DataFrame, body: str, schema: T.StructType, origin: str, origin_name: str
) -> DataFrame:
    """One row per array element: the schema's fields, the origin and the index."""
    records = df.select(
        F.col(origin).alias(origin_name),
        F.posexplode(parse_json_array(F.col(body), _untyped_text(schema))).alias("src_index", "record"),
    )
    return records.select(
        *[_typed_text(F.col("record")[f.name], f.dataType).alias(f.name) for f in schema.fields],
        origin_name,
        F.col("src_index").cast("long").alias("src_index"),
    )


def read_json_arrays(spark: SparkSession, paths: str | list[str], schema: T.StructType) -> DataFrame:
    """Read JSON array files with a declared schema.

    Returns the schema's fields plus ``src_file`` (the file's path) and
    ``src_index`` (0-based position in that file's array). Ordering by file and
    index gives the order in which the source delivered the records.
    """
    files = spark.read.text(paths, wholetext=True).select(
        F.col("_metadata.file_path").alias("_file"), F.col("value")
    )
    return explode_records(files, "value", schema, "_file", "src_file")
