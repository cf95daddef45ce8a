"""From raw documents to training sequences: each stage works on all that the one before kept.

All stages take rows with nulls in any column. Columns besides those of ``documents`` come through unchanged,
whatever their names. Rows that share a doc_id count as one document unless a stage says otherwise.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seiscope.llm import decontamination, language, lines, packing, simhash
from seiscope.llm.common import row_identity, staged
from seiscope.sources.tables import read_parquet


def set_aside(docs: DataFrame) -> tuple[DataFrame, list[Column]]:
    """``docs`` with all columns but doc_id, text and n_chars renamed, so that no step's own columns can clash
    with them, and the columns that give the old names back."""
    names = {c: c if c in ("doc_id", "text", "n_chars") else f"column{i}_" for i, c in enumerate(docs.columns)}
    return docs.withColumnsRenamed(names), [F.col(new).alias(old) for old, new in names.items()]


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep texts that the classifier of one language accepts; null texts and texts without letters go.

    Every row is judged by its own text, repeated rows alike.
    """
    training = docs.where(~language.is_held_out(F.col("doc_id")) & F.col("doc_id").isNotNull())
    rows, columns = set_aside(docs)
    found = language.predict(rows, language.train(training), rows.columns)
    return found.where((F.col("lang_pred") != language.UNKNOWN) & (F.col("score") >= 0.5)).select(columns)


def without_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take out lines that an earlier document holds, and documents of which nothing is left.

    Rows without a doc_id come last. A repeated row keeps the lines that its first copy keeps.
    """
    rows, columns = set_aside(docs)
    kept = lines.without_repeated_lines(rows)
    kept = kept.where((F.col("n_dropped") == 0) | (F.length(F.trim("text")) > 0))
    return kept.withColumn("n_chars", F.length("text").cast("long")).select(columns)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest doc_id of each group of near duplicates.

    Rows that share a doc_id stay or go together, and rows without one stay.
    """
    groups = simhash.near_duplicates(docs, words=4, radius=4)
    others = groups.where(F.col("doc_id") != F.col("component_id")).select("doc_id").distinct()
    return docs.join(staged(others, "near_duplicates"), "doc_id", "left_anti").select(docs.columns)


def without_benchmark_items(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold an item of the benchmark, each row judged by its own text."""
    found = decontamination.contaminated(docs, read_parquet(spark, sf_dir, "benchmark")).select("id_", "text_").distinct()
    named = docs.select(F.struct(*docs.columns).alias("row_"), *[c.alias(n) for n, c in row_identity().items()])
    return named.join(staged(found, "contaminated"), ["id_", "text_"], "left_anti").select("row_.*")


def training_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place the documents in sequences of 2048 tokens; a null text is a separator alone."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("language identification", known_language),
    ("line deduplication", without_repeated_lines),
    ("near deduplication", without_near_duplicates),
    ("benchmark decontamination", without_benchmark_items),
    ("packing", training_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; what each returns is written and read again."""
    docs = read_parquet(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), name.replace(" ", "_"))
    return docs
