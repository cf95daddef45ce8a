"""Steps that the corpus operators share."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seiscope.operators.rows import with_computed
from seiscope.session import new_output_dir

WHITE_SPACE = " \t\n\x0b\x0c\r"
ARROW_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"
FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def staged(df: DataFrame, job: str, arrow_rows: int = 500, file_rows: int = 0) -> DataFrame:
    """Write ``df`` below the shared folder and read it back.

    This cuts the lineage, so that a lost executor costs one stage and not the whole job, and
    frees the shuffle files behind ``df``. ``arrow_rows`` bounds the rows, and with them the
    text, that a Python worker holds at a time; ``file_rows`` bounds those of a file, which a reader
    may hold together, where rows are large.
    """
    spark = df.sparkSession
    target = new_output_dir(spark, job)
    settings = {FREE_SHUFFLES: "true", ARROW_ROWS: str(arrow_rows)}
    before = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        df.write.option("maxRecordsPerFile", file_rows).parquet(target)
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)
    return spark.read.schema(df.schema).parquet(target)


def ascii_lower(text: Column) -> Column:
    """``text`` with A-Z lower-cased and every other character as it is."""
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.when(text.rlike(r"[^\x00-\x7F]"), F.translate(text, upper, upper.lower())).otherwise(F.lower(text))


def text_slices(texts: list[str], chars: int) -> Iterator[slice]:
    """Consecutive slices of ``texts`` of about ``chars`` characters, one text at least."""
    ends = np.cumsum([len(t) for t in texts])
    start = 0
    while start < len(texts):
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + chars, "right")))
        yield slice(start, stop)
        start = stop


def row_identity() -> dict[str, Column]:
    """A row's doc_id, rows without one coming last, and its text's hash; together they name the row."""
    return {"id_": F.coalesce("doc_id", F.lit(2**63 - 1)), "text_": F.xxhash64(F.coalesce("text", F.lit("")))}


def with_shingles(df: DataFrame, text: Column, name: str, words: int = 5) -> DataFrame:
    """Add column ``name``: the hashes of all word shingles of ``text``, in order, repeats included.

    Letters are lower-cased; a text shorter than a shingle is one shingle, a blank one has none.
    """
    trimmed = F.btrim(F.lower(text), F.lit(WHITE_SPACE))
    hashed = F.transform(F.split(trimmed, "[ \\t\\n\\x0B\\f\\r]+"), lambda w: F.xxhash64(w))
    step = with_computed(df, {"hashes_": F.when(F.length(trimmed) > 0, hashed)})
    starts = F.sequence(F.lit(1), F.greatest(F.lit(1), F.size("hashes_") - (words - 1)))
    shingles = F.transform(starts, lambda i: F.xxhash64(*[F.try_element_at("hashes_", i + k) for k in range(words)]))
    empty = F.array().cast("array<bigint>")
    return with_computed(step, {name: F.when(F.col("hashes_").isNotNull(), shingles).otherwise(empty)}).drop("hashes_")
