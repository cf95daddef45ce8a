"""Removing lines that repeat across documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seiscope.llm.common import WHITE_SPACE, ascii_lower, row_identity, staged
from seiscope.operators.rows import with_computed
from seiscope.sources.tables import read_parquet

MIN_KEY_CHARS = 10
SPLITS = 64


def _lines(docs: DataFrame) -> Column:
    return F.split(F.coalesce("text", F.lit("")), "\n")


def line_hashes(docs: DataFrame, min_chars: int = MIN_KEY_CHARS) -> DataFrame:
    """Every line's place and the two hashes of its key, for keys of at least ``min_chars``."""
    lines = docs.select(*[c.alias(n) for n, c in row_identity().items()], F.posexplode(_lines(docs)).alias("line_", "raw_"))
    keyed = with_computed(lines, {"key_": ascii_lower(F.btrim("raw_", F.lit(WHITE_SPACE)))})
    return keyed.where(F.length("key_") >= min_chars).select(
        F.xxhash64("key_").alias("h1"), F.xxhash64(F.lit(1), "key_").alias("h2"), "id_", "text_", "line_"
    )


def drop_bitmaps(docs: DataFrame, min_chars: int = MIN_KEY_CHARS) -> DataFrame:
    """Per document that loses lines: a compressed bitmap of them, 64 lines to a word.

    Line hashes are range-partitioned and sorted by document and position, and the stream of each
    hash is compared with its first document. A frequent line would put its whole stream into one
    task, so each hash is first streamed in ``SPLITS`` parts by document; what follows the
    first document of a part is dropped at once, and only the parts' first documents meet again.
    Words without a dropped line are left out.
    """
    hashes = staged(line_hashes(docs, min_chars), "line_hashes")
    split = hashes.withColumn("split_", F.pmod(F.xxhash64("id_"), F.lit(SPLITS)).cast("int"))
    ranged = split.repartitionByRange("h1", "h2", "split_")
    later = F.col("id_") > F.first("id_").over(Window.partitionBy("h1", "h2", "split_").orderBy("id_", "line_"))
    parts = ranged.withColumn("later_", later).withColumn("split_", F.when(F.col("later_"), F.col("split_")).otherwise(-1))
    first = F.first("id_").over(Window.partitionBy("h1", "h2", "split_").orderBy("id_", "line_"))
    dropped = parts.withColumn("first_", first).where(F.col("later_") | (F.col("id_") > F.col("first_")))
    bit = F.expr("shiftleft(1L, line_ % 64)")
    words = dropped.groupBy("id_", "text_", F.expr("line_ div 64").cast("int").alias("word")).agg(F.bit_or(bit).alias("bits"))
    return words.groupBy("id_", "text_").agg(
        F.map_from_entries(F.collect_list(F.struct("word", "bits"))).alias("dropped_"),
        F.max("word").alias("last_word_"),
        F.sum(F.bit_count("bits")).alias("n_dropped_"),
    )


def without_repeated_lines(docs: DataFrame, min_chars: int = MIN_KEY_CHARS) -> DataFrame:
    """``docs`` (doc_id, text and any other columns) without lines that an earlier document holds.

    A line's key is the line without white space at its ends and with A-Z lower-cased. Keys of
    at least ``min_chars`` characters stay only in the smallest doc_id that holds them, there with
    all their lines; shorter keys always stay. Adds n_lines (before) and n_dropped. A null text is
    one empty line. Rows with the same doc_id count as one document, rows without a doc_id as
    the last one.
    """
    rows = docs.select(F.struct("*").alias("row_"), *[c.alias(n) for n, c in row_identity().items()])
    joined = rows.join(drop_bitmaps(docs, min_chars), ["id_", "text_"], "left")
    dense = F.transform(F.sequence(F.lit(0), F.col("last_word_")), lambda w: F.coalesce(F.element_at("dropped_", w), F.lit(0)))
    text = F.coalesce("row_.text", F.lit(""))
    split = with_computed(joined, {"lines_": F.when(F.col("last_word_").isNotNull(), F.split(text, "\n")), "bits_": dense})
    stays = F.filter(
        "lines_",
        lambda _, i: (i >= (F.col("last_word_") + 1) * 64)
        | (F.getbit(F.coalesce(F.get("bits_", (i / 64).cast("int")), F.lit(0)), i % 64) == 0),
    )
    kept = F.when(F.col("last_word_").isNull(), text).otherwise(F.array_join(stays, "\n"))
    n_lines = F.length(text) - F.length(F.replace(text, F.lit("\n"), F.lit(""))) + 1
    others = [F.col(f"row_.`{c}`") for c in docs.columns if c not in ("text", "n_lines", "n_dropped")]
    return split.select(
        *others,
        kept.alias("text"),
        n_lines.cast("long").alias("n_lines"),
        F.coalesce("n_dropped_", F.lit(0)).cast("long").alias("n_dropped"),
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """What line deduplication leaves of each row of ``documents``, as counts and a digest."""
    docs = read_parquet(spark, data_dir, "documents").select("doc_id", "text")
    return without_repeated_lines(docs).select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
