"""Near-duplicate documents by SimHash, compared bit plane by bit plane."""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seiscope.llm.common import staged
from seiscope.llm.graph import component_roots
from seiscope.sources.tables import read_parquet

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASH_SEED = 42
BUCKET_ROWS = 4096
PLANES_PER_PASS = 16


def simhash(text: str, words: int = SHINGLE_WORDS) -> int:
    """The 64-bit SimHash of the XXH64 hashes of all word shingles; 0 without words.

    A-Z are lower-cased, white space is ASCII's; a text shorter than a shingle is one shingle.
    """
    import xxhash

    parts = text.encode().lower().split()
    if not parts:
        return 0
    joined = b" ".join(parts)
    ends = np.cumsum([len(p) + 1 for p in parts]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    size = min(words, len(parts))
    digest = xxhash.xxh64_intdigest
    spans = zip(starts[: len(parts) - size + 1].tolist(), ends[size - 1 :].tolist())
    hashes = np.array([digest(joined[a:b], HASH_SEED) for a, b in spans], "<u8")
    counts = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 65536):
        some = hashes[at : at + 65536].view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(some, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(counts * 2 > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, words: int = SHINGLE_WORDS) -> DataFrame:
    """doc_id and fingerprint (the SimHash as a signed 64-bit number); a null text is empty."""

    def compute(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            values = np.array([simhash(t, words) for t in batch["text"].fillna("")], np.uint64)
            yield pd.DataFrame({"doc_id": batch["doc_id"], "fingerprint": values.view(np.int64)})

    return docs.select("doc_id", "text").mapInPandas(compute, "doc_id long, fingerprint long")


def near_pairs(values: np.ndarray, bucket_ends: np.ndarray, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index pairs (i, j), i < j < bucket_ends[i], of 64-bit values at most ``radius`` bits apart.

    Bit b of 64 neighbouring values makes one word of plane b, so that one operation compares a
    value with 64 others. Carry-save counters hold their distances, also one bit to a word. After
    every ``PLANES_PER_PASS`` planes, words in which all 64 exceed the radius are abandoned.
    """
    if len(values) < 2:
        return
    n_words = -(-len(values) // 64)
    padded = np.zeros(n_words * 64, np.uint64)
    padded[: len(values)] = values
    bits = np.unpackbits(padded.astype("<u8").view(np.uint8).reshape(n_words, 64, 8), axis=2, bitorder="little")
    planes = np.ascontiguousarray(np.packbits(bits.transpose(2, 0, 1), axis=2, bitorder="little")).view("<u8")[:, :, 0]
    first, last = (np.arange(len(values)) + 1) // 64, (bucket_ends - 1) // 64
    spans = np.maximum(last - first + 1, 0)
    spans[bucket_ends <= np.arange(len(values)) + 1] = 0
    n_counters = radius.bit_length()
    ends = np.cumsum(spans)
    at = 0
    while at < len(values):
        stop = max(at + 1, int(np.searchsorted(ends, (ends[at - 1] if at else 0) + 500_000, "right")))
        n = spans[at:stop]
        query = np.repeat(np.arange(at, stop), n)
        word = np.repeat(first[at:stop] - np.cumsum(n) + n, n) + np.arange(n.sum())
        low = np.maximum(query + 1 - word * 64, 0).astype(np.uint64)
        high = np.minimum(bucket_ends[query] - word * 64, 64)
        full = np.uint64(2**64 - 1)
        alive = (full << low) & (full >> (64 - high).astype(np.uint64))
        counters = [np.zeros(len(query), np.uint64) for _ in range(n_counters)]
        for plane in range(64):
            own = np.uint64(0) - ((values[query] >> np.uint64(plane)) & np.uint64(1))
            carry = planes[plane][word] ^ own
            for k, counter in enumerate(counters):
                counters[k], carry = counter ^ carry, counter & carry
            alive &= ~carry  # the counters ran over
            if plane % PLANES_PER_PASS == PLANES_PER_PASS - 1:
                above, equal = np.zeros(len(query), np.uint64), np.full(len(query), full)
                for k in reversed(range(n_counters)):
                    if radius >> k & 1:
                        equal &= counters[k]
                    else:
                        above |= equal & counters[k]
                        equal &= ~counters[k]
                alive &= ~above
                stay = alive != 0
                query, word, alive = query[stay], word[stay], alive[stay]
                counters = [c[stay] for c in counters]
        found = np.unpackbits(alive.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        row, bit = np.nonzero(found)
        yield query[row], word[row] * 64 + bit
        at = stop


def merge(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Labels (each the smallest index of its group) after joining the groups of a[i] and b[i]."""
    while len(a):
        x, y = labels[a], labels[b]
        apart = x != y
        a, b, x, y = a[apart], b[apart], x[apart], y[apart]
        np.minimum.at(labels, np.maximum(x, y), np.minimum(x, y))
        while (further := labels[labels]).tolist() != labels.tolist():
            labels = further
    return labels


def near_links(prints: DataFrame, radius: int = MAX_DISTANCE) -> DataFrame:
    """Links (a > b) that connect all ``prints`` (distinct fingerprint) within ``radius`` bits.

    With the bits in ``n`` blocks, two values within the radius agree in n - radius blocks at
    least, so values are compared only where those agree. n follows the number of rows, which
    keeps buckets small; each n finds every pair. A bucket of more than ``BUCKET_ROWS`` is cut into
    parts and each pair of parts becomes a bucket. A bucket returns one link per row at most, to
    the smallest fingerprint that it can be reached from there, not all its pairs.
    """
    n_rows = prints.count()
    blocks = next(n for n in range(radius + 1, 64) if 64 * (n - radius) / n >= math.log2(max(n_rows, 1) / 64 + 1))
    cuts = [64 * i // blocks for i in range(blocks + 1)]
    masks = [
        sum(((1 << (cuts[i + 1] - cuts[i])) - 1) << cuts[i] for i in chosen)
        for chosen in combinations(range(blocks), blocks - radius)
    ]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    keys = F.array(*[F.struct(F.lit(k).alias("table"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("key")) for k, m in enumerate(signed)])
    rows = prints.select("fingerprint", F.inline(keys))
    large = rows.groupBy("table", "key").count().where(F.col("count") > BUCKET_ROWS)
    parts = F.ceil(F.coalesce("count", F.lit(1)) / (BUCKET_ROWS // 2)).cast("int")
    own = F.pmod(F.xxhash64("fingerprint"), F.col("parts")).cast("int")
    split = rows.join(staged(large, "large_buckets"), ["table", "key"], "left").withColumn("parts", parts).withColumn("own", own)
    other = F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("other")
    paired = split.select("*", other).select(
        "fingerprint", F.xxhash64("table", "key", F.least("own", "other"), F.greatest("own", "other")).alias("bucket")
    )

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = pd.DataFrame({"fingerprint": [], "bucket": []}, dtype="int64")

        def links(rows: pd.DataFrame) -> pd.DataFrame:
            values, bucket = rows["fingerprint"].to_numpy(), rows["bucket"].to_numpy()
            ends = np.searchsorted(bucket, bucket, "right")
            labels = np.arange(len(values))
            for a, b in near_pairs(values.view(np.uint64), ends, radius):
                labels = merge(labels, a, b)
            linked = labels != np.arange(len(values))
            return pd.DataFrame({"a": values[linked], "b": values[labels[linked]]})

        for batch in batches:
            held = pd.concat([held, batch], ignore_index=True)
            whole = int(np.searchsorted(held["bucket"], held["bucket"].iloc[-1])) if len(held) else 0
            if whole:  # the last bucket may go on in the next batch
                yield links(held.iloc[:whole])
                held = held.iloc[whole:]
        yield links(held)

    by_bucket = paired.repartition("bucket").sortWithinPartitions("bucket", "fingerprint")
    return by_bucket.mapInPandas(compare, "a long, b long")


def near_duplicates(docs: DataFrame, words: int = SHINGLE_WORDS, radius: int = MAX_DISTANCE) -> DataFrame:
    """doc_id, fingerprint (16 hex digits) and component_id, the smallest doc_id that links reach.

    Fingerprints link when at most ``radius`` bits differ. Equal ones are compared once, so copies
    cost no comparisons. A null text is empty; texts without words all have fingerprint 0. Rows
    without a doc_id are linked too, but never name a component that has another row.
    """
    found = staged(fingerprints(docs, words), "fingerprints")
    prints = staged(found.groupBy("fingerprint").agg(F.min("doc_id").alias("least_id")), "fingerprints")
    roots = component_roots(staged(near_links(prints.select("fingerprint"), radius), "links", arrow_rows=50_000))
    rooted = prints.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").select(
        "fingerprint", "least_id", F.coalesce("root", "fingerprint").alias("root")
    )
    least = rooted.groupBy("root").agg(F.min("least_id").alias("component_id"))
    named = staged(rooted.join(least, "root").select("fingerprint", "component_id"), "components")
    return found.join(named, "fingerprint").select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id"
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the near duplicates among ``documents``."""
    return near_duplicates(read_parquet(spark, data_dir, "documents"))
