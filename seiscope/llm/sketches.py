"""Document fingerprints that keep every shingle hash below a fixed threshold."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seiscope.llm.common import row_identity, staged, with_shingles
from seiscope.operators.rows import with_computed
from seiscope.sources.tables import read_parquet

KEPT_SHARE = 8  # one hash in so many is kept


def with_sketch(df: DataFrame, text: Column, name: str) -> DataFrame:
    """Add ``name``: the sorted distinct 32-bit shingle hashes of ``text`` below 1/KEPT_SHARE of their range.

    The smallest hash always stays, so that only a text without words has an empty sketch. The sketch
    of a union of texts is the union of their sketches, less what is then neither below the threshold
    nor the smallest.
    """
    hashed = with_shingles(df, text, "shingles_")
    short = with_computed(hashed, {"short_": F.transform("shingles_", lambda h: F.shiftrightunsigned(h, 32))})
    below = F.filter("short_", lambda h: h < 2**32 // KEPT_SHARE)
    least = F.filter(F.array(F.array_min("short_")), lambda h: h.isNotNull())
    kept = F.sort_array(F.array_distinct(F.concat(least, below)))
    return with_computed(short, {name: kept}).drop("shingles_", "short_")


def containment(a: Column, b: Column) -> Column:
    """The estimated share of the smaller text's shingles that the other holds too; 1 for two empty sketches."""
    smaller = F.least(F.size(a), F.size(b))
    return F.when(smaller > 0, F.size(F.array_intersect(a, b)) / smaller).otherwise((F.size(a) == F.size(b)).cast("double"))


def as_text(sketch: Column) -> Column:
    """Eight hexadecimal digits for each hash."""
    return F.array_join(F.transform(sketch, lambda h: F.lpad(F.lower(F.hex(h)), 8, "0")), "")


def followers(rows: DataFrame) -> DataFrame:
    """For each (id_, text_) of ``rows`` the next in order, as next_id_ and next_text_; the last is followed by the first.

    The keys are range-partitioned and each partition is walked on its own; only the first key of
    each partition is passed on to the one before.
    """
    keys = rows.select("id_", "text_", "n_chars").distinct().repartitionByRange("id_", "text_")
    keys = staged(keys.withColumn("part_", F.spark_partition_id()), "ordered_ids")
    this, all_parts = F.struct("id_", "text_"), Window.orderBy("part_")
    firsts = keys.groupBy("part_").agg(F.min(this).alias("first_"))
    whole = all_parts.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    firsts = firsts.select("part_", F.coalesce(F.lead("first_").over(all_parts), F.min("first_").over(whole)).alias("after_"))
    following = F.lead(this).over(Window.partitionBy("part_").orderBy("id_", "text_"))
    linked = keys.withColumn("next_", following).join(firsts, "part_").withColumn("next_", F.coalesce("next_", "after_"))
    return linked.select("id_", "text_", "n_chars", F.col("next_.id_").alias("next_id_"), F.col("next_.text_").alias("next_text_"))


def compare_with_edits(docs: DataFrame) -> DataFrame:
    """Fingerprint each text, the same text with its last quarter replaced, and compare them.

    The replacement is the start of the next document's text by doc_id. Returns a row for each of
    ``docs`` (doc_id, text): n_chars, edited_sha256, fingerprint, edited_fingerprint, near_edited and
    near_next. A null text is empty; a row without doc_id comes last. Rows equal in doc_id and text
    take one place in the order.
    """
    identity = [c.alias(n) for n, c in row_identity().items()]
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), *identity)
    own = with_sketch(texts.withColumn("n_chars", F.length("text").cast("long")), F.col("text"), "sketch")
    own = staged(own.select("id_", "text_", "n_chars", "sketch"), "sketches")
    order = staged(followers(own), "followers")
    sketches = own.groupBy("id_", "text_").agg(F.first("sketch").alias("sketch"))

    quarter = F.floor(F.col("n_chars") / 4).cast("int")
    heads = texts.select(F.col("id_").alias("next_id_"), F.col("text_").alias("next_text_"), F.col("text").alias("next_"))
    heads = heads.join(order, ["next_id_", "next_text_"]).select("id_", "text_", "n_chars", F.substring("next_", F.lit(1), quarter).alias("head_"))
    heads = staged(heads, "heads").groupBy("id_", "text_").agg(F.first("n_chars").alias("n_chars"), F.first("head_").alias("head_"))
    edited = F.concat(F.substring("text", F.lit(1), (F.col("n_chars") - quarter).cast("int")), "head_")
    joined = with_computed(texts.join(heads, ["id_", "text_"]), {"edited_": edited})
    joined = with_sketch(joined.select("doc_id", "id_", "text_", "n_chars", "edited_"), F.col("edited_"), "edited_sketch")
    joined = staged(joined.withColumn("edited_sha256", F.sha2("edited_", 256)).drop("edited_"), "edited")

    following = sketches.select(F.col("id_").alias("next_id_"), F.col("text_").alias("next_text_"), F.col("sketch").alias("next_sketch"))
    compared = joined.join(order.drop("n_chars"), ["id_", "text_"]).join(sketches, ["id_", "text_"]).join(following, ["next_id_", "next_text_"])
    return compared.select(
        "doc_id",
        "n_chars",
        "edited_sha256",
        as_text(F.col("sketch")).alias("fingerprint"),
        as_text(F.col("edited_sketch")).alias("edited_fingerprint"),
        containment(F.col("sketch"), F.col("edited_sketch")).alias("near_edited"),
        containment(F.col("sketch"), F.col("next_sketch")).alias("near_next"),
    )


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint every row of ``documents`` and an edited version of it."""
    return compare_with_edits(read_parquet(spark, data_dir, "documents"))
