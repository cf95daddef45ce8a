"""Finding benchmark items inside documents."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seiscope.llm.common import row_identity, staged, with_shingles
from seiscope.operators.rows import with_computed
from seiscope.sources.tables import read_parquet

SHINGLE_WORDS = 5
MIN_SIMILARITY = 0.8
MAX_DISTANCE = 23  # bits; at the least similarity 13 are expected to differ, with a deviation of 3.2
BLOCKS = 8


def simhash(shingles: str) -> Column:
    """64 bits, each set if it is set in over half of the shingle hashes."""

    def bit(k: int) -> Column:
        mask = F.lit((1 << k) - (1 << 64 if k == 63 else 0))
        count = F.size(F.filter(shingles, lambda h: h.bitwiseAND(mask) != 0))
        return F.when(count * 2 > F.size(shingles), mask).otherwise(F.lit(0))

    fingerprint = bit(0)
    for k in range(1, 64):
        fingerprint = fingerprint.bitwiseOR(bit(k))
    return fingerprint


def _blocks(fingerprint: str) -> Column:
    """The fingerprint's eight bytes, numbered."""
    byte = lambda k: F.shiftright(fingerprint, 8 * k).bitwiseAND(F.lit(255)).cast("int")
    return F.array(*[F.struct(F.lit(k).alias("block"), byte(k).alias("value")) for k in range(BLOCKS)])


def _windows(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Item-sized windows of documents that could be as similar to an item as is asked for.

    A document with fewer shingles than the item is one window. That likeness takes shingles of items
    of that size at ``MIN_SIMILARITY`` of the places that window and item have on average, so only
    windows with so many are made, from all documents: id_, text_, doc_id, size (the item's), start
    (in shingles) and the window's shingles.
    """
    known = items.select(F.explode("shingles").alias("hash"), "size").distinct()
    identity = [c.alias(n) for n, c in row_identity().items()]
    texts = docs.select("doc_id", "text", *identity)
    places = with_shingles(texts.select("id_", "text_", "text"), F.col("text"), "all_", SHINGLE_WORDS)
    places = places.select("id_", "text_", F.size("all_").alias("length"), F.posexplode("all_").alias("place", "hash")).join(known, "hash")
    span = F.least("size", F.max("length")).alias("span")
    places = places.groupBy("id_", "text_", "size").agg(F.sort_array(F.collect_set("place")).alias("places"), span)
    needed = F.ceil((F.col("size") + F.col("span")) / 2 * MIN_SIMILARITY - 1e-9).cast("int")
    places = staged(places.withColumn("needed", needed).where(F.size("places") >= F.col("needed")), "item_places")

    def starts(i: Column) -> Column:
        first, last = F.get("places", i), F.get("places", i + F.col("needed") - 1)
        earliest = F.greatest(last - F.col("span") + 1, F.lit(0))
        return F.when(earliest <= first, F.sequence(earliest, first)).otherwise(F.array().cast("array<int>"))

    runs = F.transform(F.sequence(F.lit(0), F.size("places") - F.col("needed")), starts)
    ranges = places.select("id_", "text_", "size", F.array_distinct(F.flatten(runs)).alias("starts")).where(F.size("starts") > 0)
    ranges = ranges.groupBy("id_", "text_").agg(F.collect_list(F.struct("size", "starts")).alias("ranges"))
    found = texts.join(staged(ranges, "item_windows"), ["id_", "text_"])
    found = with_shingles(found, F.col("text"), "all_", SHINGLE_WORDS).drop("text")
    found = found.select("doc_id", "id_", "text_", "all_", F.inline("ranges")).select("*", F.explode("starts").alias("start"))
    window = F.slice("all_", F.col("start") + 1, F.col("size"))
    return found.select("doc_id", "id_", "text_", "size", "start", window.alias("shingles"), F.size("all_").alias("length")).where(
        F.size("shingles") == F.least("size", "length")
    ).drop("length")


def similarity(a: str, b: str) -> Column:
    """Shared weight of two lists of shingles over their mean weight; a shingle weighs its count."""
    count = lambda side, x: F.size(F.filter(side, lambda y: y == x))
    shared = F.aggregate(F.array_intersect(a, b), F.lit(0), lambda n, x: n + F.least(count(a, x), count(b, x)))
    return 2 * shared / (F.size(a) + F.size(b))


def contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Documents (doc_id, text) that hold a text of ``benchmark`` (item_id, text), nearly or in full.

    Windows of an item's size, or whole documents that are shorter, are fingerprinted with SimHash. Two fingerprints at most
    ``MAX_DISTANCE`` bits apart have a byte that differs in two bits at most, so joining on bytes,
    with the item's bytes also in all forms with one or two bits changed, finds every such pair; the
    shingles then decide. Returns for each document and item its best window: doc_id, item_id,
    start_word, n_words, distance and similarity, and id_ and text_, which name the row. Case and
    white space don't count. Null and blank texts match nothing; items of less than five words match
    documents with just these words.
    """
    items = with_shingles(benchmark.select("item_id", "text"), F.col("text"), "shingles", SHINGLE_WORDS)
    items = items.withColumn("size", F.size("shingles")).where("size > 0").drop("text")
    items = staged(with_computed(items, {"item_print": simhash("shingles")}).distinct(), "benchmark_items")
    windows = with_computed(_windows(docs, items), {"print": simhash("shingles")})
    windows = staged(windows.withColumn("window", F.monotonically_increasing_id()), "windows")

    radius = MAX_DISTANCE // BLOCKS
    changes = [sum(1 << b for b in bits) for n in range(radius + 1) for bits in combinations(range(8), n)]
    near = items.select("item_id", "size", "item_print", F.inline(_blocks("item_print")))
    near = near.select("*", F.explode(F.array(*map(F.lit, changes))).alias("change"))
    near = near.withColumn("value", F.col("value").bitwiseXOR(F.col("change"))).drop("change")
    pairs = windows.select("window", "size", "print", F.inline(_blocks("print"))).join(near, ["size", "block", "value"])
    distance = F.bit_count(F.col("print").bitwiseXOR(F.col("item_print")))
    pairs = pairs.withColumn("distance", distance).where(F.col("distance") <= MAX_DISTANCE)
    pairs = pairs.select("window", "item_id", "distance").distinct()
    own = items.select("item_id", F.col("shingles").alias("item_shingles"))
    checked = with_computed(pairs.join(windows, "window").join(own, "item_id"), {"similarity": similarity("shingles", "item_shingles")})
    best = F.max(F.struct("similarity", (-F.col("start")).alias("back"), F.size("shingles").alias("size"), "distance")).alias("best")
    found = checked.where(F.col("similarity") >= MIN_SIMILARITY).groupBy("doc_id", "id_", "text_", "item_id").agg(best)
    n_words = (F.col("best.size") + SHINGLE_WORDS - 1).alias("n_words")
    return found.select("doc_id", "item_id", (-F.col("best.back")).alias("start_word"), n_words, "best.distance", "best.similarity", "id_", "text_")


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every item of ``benchmark`` found in ``documents``, with its place and likeness."""
    found = contaminated(read_parquet(spark, data_dir, "documents"), read_parquet(spark, data_dir, "benchmark"))
    return found.drop("id_", "text_")
