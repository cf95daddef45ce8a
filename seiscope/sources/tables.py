"""Reading landed tables with fixed schemas, validation and a fallback source."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from seiscope.functions.json import geojson_features


class ValidationError(ValueError):
    """The loaded event data cannot be analysed (missing columns or no rows)."""


def table_path(data_dir: str, name: str) -> str:
    """Location of a landed table ``name`` in a data folder (one Parquet dataset per table)."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_parquet(spark: SparkSession, data_dir: str, name: str, schema: T.StructType | None = None) -> DataFrame:
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(data_dir, name))


def read_table(
    spark: SparkSession,
    source: str,
    schema: T.StructType,
    include: Sequence[str] | None = None,
    exclude: Sequence[str] = (),
    fmt: str = "parquet",
    empty_as_null: bool = True,
) -> DataFrame:
    """Typed scan with an include list and an exclude list.

    Columns come out in ``include`` order, minus ``exclude``. With ``empty_as_null`` every string
    column whose value is exactly "" reads as null (white space is kept). A missing source
    reads as an empty table with the same columns.
    """
    names = [f.name for f in schema.fields]
    wanted = [c for c in (include if include is not None else names) if c not in set(exclude)]
    unknown = [c for c in wanted if c not in names]
    if unknown:
        raise ValueError(f"columns not in the schema: {unknown}")
    try:
        df = spark.read.schema(schema).format(fmt).load(source)
    except Exception as err:
        if "PATH_NOT_FOUND" not in str(err) and "does not exist" not in str(err):
            raise
        df = spark.createDataFrame([], schema)
    types = {f.name: f.dataType for f in schema.fields}
    cols = []
    for c in wanted:
        if empty_as_null and isinstance(types[c], T.StringType):
            cols.append(F.nullif(F.col(c), F.lit("")).alias(c))
        else:
            cols.append(F.col(c))
    return df.select(*cols)


def read_json(spark: SparkSession, path: str, schema: T.StructType, multi_line: bool = False) -> DataFrame:
    """JSON records (one per line, or one array with ``multi_line``) with a fixed schema.

    Raises when the path is missing. Empty strings stay empty strings.
    """
    return (
        spark.read.schema(schema)
        .option("multiLine", multi_line)
        .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX")
        .json(path)
    )


def validate(df: DataFrame, required: Sequence[str]) -> DataFrame:
    """Raise :class:`ValidationError` when a required column is missing or there are no rows.

    ``isEmpty`` stops at the first row found instead of counting the table.
    """
    missing = [c for c in required if c not in df.columns]
    if missing:
        raise ValidationError(f"missing columns: {missing}")
    if df.isEmpty():
        raise ValidationError("no rows to analyse")
    return df


def load_with_fallback(
    primary: Callable[[], DataFrame], fallback: Callable[[], DataFrame], required: Sequence[str]
) -> DataFrame:
    """Load ``primary``; on any read error load ``fallback`` instead; then validate.

    The primary is read to its end inside the ``try``, so that a damaged file anywhere in it
    surfaces there, and the result stays persisted for the caller, who releases it. An empty but
    readable primary fails validation and does not fall back.
    """
    df = None
    try:
        df = primary().persist()
        df.count()
    except Exception:
        if df is not None:
            df.unpersist()
        df = fallback().persist()
    return validate(df, required)


def read_geojson(spark: SparkSession, path: str) -> DataFrame:
    """GeoJSON FeatureCollection files (one collection per file, any size): one row per
    feature with its file, 0-based position and the feature as a variant. A collection
    without ``features`` gives no rows; an unreadable file gives none either."""
    files = spark.read.option("wholetext", True).text(path).select(
        F.input_file_name().alias("source"), "value", F.try_parse_json("value").alias("_doc")
    )
    return files.select("source", F.posexplode(geojson_features(F.col("value"), F.col("_doc"))).alias("position", "feature"))


def create_table(df: DataFrame, target: str, schema: T.StructType, time_column: str = "time") -> str:
    """Write ``df`` as a new typed table at ``target`` (a new folder: each version of a table
    gets its own, so nothing already stored is deleted).

    Every schema field is cast with ``try_cast`` (a value that does not fit reads as null) and
    the table is partitioned by ``month``, the first day of the UTC month of ``time_column``, so
    that :func:`in_time_range` reads only the months it needs. Rows are brought together by month
    before the write; adaptive execution splits a month that holds a large share of them.
    """
    cols = [F.col(f.name).try_cast(f.dataType).alias(f.name) if f.name in df.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in schema.fields]
    typed = df.select(*cols).withColumn("month", F.trunc(time_column, "month"))
    typed.hint("rebalance", "month").write.mode("errorifexists").partitionBy("month").parquet(target)
    return target


def in_time_range(table: DataFrame, start: dt.datetime, end: dt.datetime, time_column: str = "time") -> DataFrame:
    """Rows of a table stored by month with ``start`` <= time < ``end``, reading only those months."""
    first, last = F.trunc(F.lit(start), "month"), F.trunc(F.lit(end), "month")
    t = F.col(time_column)
    return table.where((F.col("month") >= first) & (F.col("month") <= last) & (t >= F.lit(start)) & (t < F.lit(end)))
