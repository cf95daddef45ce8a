"""Language identification with a string kernel.

Two texts are as alike as the character n-grams of one to three letters that both contain (the
blended-spectrum presence kernel, normalised). A Nystroem map with landmark texts turns the kernel
into short vectors, on which one ridge regression per language is fitted.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seiscope.llm.common import staged, text_slices
from seiscope.sources.tables import read_parquet

MAX_GRAM = 3
GRAM_SLOTS = 4096
ROWS_PER_LANGUAGE = 1000
LANDMARKS = 256
RIDGE = 0.1
UNKNOWN = "und"


class LanguageModel(NamedTuple):
    languages: list[str]
    weights: np.ndarray  # GRAM_SLOTS x languages


def letter_table() -> np.ndarray:
    """For each code point, whether it is a letter."""
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def gram_presence(texts: list[str], letters: np.ndarray) -> np.ndarray:
    """Which n-grams of lower-cased letters each text holds, hashed to GRAM_SLOTS columns.

    Each run of other characters counts as one word break.
    """
    lowered = [t.lower() for t in texts]
    owner = np.repeat(np.arange(len(texts)), [len(t) for t in lowered])
    codes = np.frombuffer("".join(lowered).encode("utf-32-le", "surrogatepass"), "<u4")
    codes = np.where(letters[codes], codes, np.uint32(0))
    stay = codes != 0
    stay[1:] |= codes[:-1] != 0
    codes, owner = codes[stay].astype(np.uint64), owner[stay]
    present = np.zeros((len(texts), GRAM_SLOTS), bool)
    gram = np.zeros(len(codes), np.uint64)
    for n in range(1, min(MAX_GRAM, len(codes)) + 1):
        gram = gram[: len(codes) - n + 1] * np.uint64(0x110001) + codes[n - 1 :] + np.uint64(1)
        slot = (gram * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(52)
        whole = owner[: len(slot)] == owner[n - 1 :]
        if n == 1:
            whole &= codes != 0
        present[owner[: len(slot)][whole], slot[whole].astype(np.int64)] = True
    return present


def normalised(present: np.ndarray) -> np.ndarray:
    rows = present.astype(np.float32)
    return rows / np.maximum(np.sqrt(rows.sum(axis=1, keepdims=True)), 1)


def fit(present: np.ndarray, languages: np.ndarray, landmarks: int = LANDMARKS, ridge: float = RIDGE) -> LanguageModel:
    """One-versus-rest kernel ridge regression on the Nystroem map of evenly chosen landmarks."""
    names = sorted(set(languages))
    if not names:
        return LanguageModel([], np.zeros((GRAM_SLOTS, 0), np.float32))
    rows = normalised(present).astype(np.float64)
    marks = rows[np.unique(np.linspace(0, len(rows) - 1, landmarks).astype(int))]
    values, vectors = np.linalg.eigh(marks @ marks.T)
    good = values > 1e-6 * values.max()
    root = vectors[:, good] / np.sqrt(values[good])
    mapped = rows @ marks.T @ root
    targets = np.where(languages[:, None] == np.array(names), 1.0, -1.0)
    balance = (1 / (targets > 0).sum(axis=0))[np.searchsorted(names, languages)][:, None]
    gram = mapped.T @ (mapped * balance) + ridge / len(rows) * np.eye(mapped.shape[1])
    solved = np.linalg.solve(gram, mapped.T @ (targets * balance))
    # The kernel is a product of presence vectors, so landmarks, map and regressions fold into one matrix.
    return LanguageModel(names, (marks.T @ root @ solved).astype(np.float32))


def train(docs: DataFrame, rows_per_language: int = ROWS_PER_LANGUAGE) -> LanguageModel:
    """Fit on at most ``rows_per_language`` rows (chosen by a hash) of each non-null ``lang``."""
    known = docs.where("lang is not null and text is not null").select("doc_id", "lang", F.xxhash64("doc_id").alias("draw"))
    # A share of each language with three times the rows wanted goes on, and of those the first by their hash.
    share = known.groupBy("lang").agg((3.0 * rows_per_language / F.count("*")).alias("share"))
    drawn = known.join(share, "lang").where(F.col("draw") < (F.least("share", F.lit(1.0)) * 2 - 1) * 2.0**63)
    order = Window.partitionBy("lang").orderBy("draw", "doc_id")
    chosen = drawn.withColumn("place", F.row_number().over(order)).where(F.col("place") <= rows_per_language)
    sample = docs.select("doc_id", "text").join(staged(chosen.select("doc_id", "lang"), "language_sample_ids"), "doc_id")

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        letters = letter_table()
        for batch in batches:
            present = gram_presence(batch["text"].fillna("").tolist(), letters)
            yield pd.DataFrame({"doc_id": batch["doc_id"], "lang": batch["lang"], "grams": [r.tobytes() for r in np.packbits(present, axis=1)]})

    grams = staged(sample.mapInPandas(pack, "doc_id long, lang string, grams binary"), "language_sample")
    rows = grams.orderBy("lang", "doc_id").collect()
    present = np.array([np.unpackbits(np.frombuffer(r.grams, np.uint8)) for r in rows], bool).reshape(-1, GRAM_SLOTS)
    return fit(present, np.array([r.lang for r in rows], object))


def predict(docs: DataFrame, model: LanguageModel, keep: list[str]) -> DataFrame:
    """The columns ``keep``, then lang_pred and score, from the text alone.

    The score is how far the language's regression accepts the text: 1 in full, 0.5 is its
    threshold, 0 a full refusal. Texts that are null or have no letters are ``und`` with score 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def classify(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        letters, (languages, weights) = letter_table(), shared.value
        names = np.array([*languages, UNKNOWN], object)
        for batch in batches:
            texts = batch["text"].fillna("").tolist()
            best, score = np.full(len(texts), len(languages)), np.zeros(len(texts))
            for part in text_slices(texts, 1_000_000) if languages else ():
                present = gram_presence(texts[part], letters)
                values = normalised(present) @ weights
                known = present.any(axis=1)
                best[part] = np.where(known, values.argmax(axis=1), len(languages))
                score[part] = np.where(known, np.clip((values.max(axis=1) + 1) / 2, 0, 1), 0)
            yield batch[keep].assign(lang_pred=names[best], score=score)

    types = dict(docs.dtypes)
    schema = ", ".join(f"`{c}` {types[c]}" for c in keep) + ", lang_pred string, score double"
    return docs.select(*dict.fromkeys([*keep, "text"])).mapInPandas(classify, schema)


def is_held_out(doc_id: Column, folds: int = 5, fold: int = 0) -> Column:
    """Whether a document belongs to the fold kept out of training; one without id never does."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % folds == fold, F.lit(False))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every row of ``documents``, learned from four fifths of them."""
    docs = read_parquet(spark, data_dir, "documents").withColumn("held_out", is_held_out(F.col("doc_id")))
    model = train(docs.where("not held_out and doc_id is not null"))
    return predict(docs, model, ["doc_id", "held_out"])
