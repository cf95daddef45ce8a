"""Document quality from the text and from where it comes.

A classifier fitted on labelled documents gives each text evidence for or against it. Sites and their
sections (paths) get posterior rates of bad documents, each level shrunk toward the one above as
far as its size and the spread between its peers suggest, and these rates are the documents' priors.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seiscope.llm.common import staged
from seiscope.sources.tables import read_parquet

LABELLED_ROWS = 20_000
MAX_MARKS = 300
MIN_ROWS = 4
MIN_G2 = 12.0  # a chance of one in two thousand for a mark without meaning
MIN_LIFT = math.log(3)
RIDGE = 0.3
PUNCTUATION = "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"


def marks(text: str) -> set[str]:
    """What a text can be judged by: its words, how they begin, its odd word endings, and a few shares in tenths."""
    words = text.split()
    distinct = set(words)
    found = set()
    for w in distinct:
        core = w.strip(PUNCTUATION)
        core = core.lower()
        found.add(core)
        if len(core) > 6:
            found.add(core[:6] + "-")
        if len(w) - len(core) > 1:
            found.add("ending " + w[len(w.rstrip(PUNCTUATION)) :][:4])
    upper = sum(map(str.isupper, words)) / max(len(words), 1)
    bare = sum(map(words.count, {w for w in distinct if not w.strip(PUNCTUATION)})) / max(len(words), 1)
    found.add(f"upper {math.ceil(upper * 10)}")
    found.add(f"bare {math.ceil(bare * 10)}")
    found.add(f"distinct {math.ceil(len(distinct) / max(len(words), 1) * 10)}")
    return found


def fitted(present: list[np.ndarray], bad: np.ndarray, n_marks: int) -> np.ndarray:
    """Weights of ``n_marks`` marks and of the intercept by ridge logistic regression, with Newton's method.

    ``present`` lists each document's marks. Marks that go together share their weight, and a single clear sign
    is enough where it is enough in the labelled documents.
    """
    x = np.zeros((len(present), n_marks + 1))
    x[:, -1] = 1
    x[np.repeat(np.arange(len(present)), [len(p) for p in present]), np.concatenate([*present, []]).astype(int)] = 1
    weights, penalty = np.zeros(n_marks + 1), np.append(np.full(n_marks, RIDGE), 1e-3)
    for _ in range(50):
        chance = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (bad - chance) - penalty * weights
        bend = (x * (chance * (1 - chance))[:, None]).T @ x + np.diag(penalty)
        step = np.linalg.solve(bend, slope)
        weights += step * min(1.0, 3 / max(np.abs(step).max(), 1e-9))
        if np.abs(step).max() < 1e-6:
            break
    return weights


def train(docs: DataFrame, labels: DataFrame, limit: int = LABELLED_ROWS) -> tuple[dict[str, float], float, float]:
    """Weights of the telling marks, the weight of having none, and the log-odds of a bad document.

    Fitted on at most ``limit`` labelled documents, chosen by a hash, and their at most ``MAX_MARKS`` most telling
    marks. A document is bad if its quality is 0 or it is toxic; rows with neither label say nothing.
    """
    bad = (F.col("quality") == 0) | (F.col("toxic") == 1)
    known = labels.select("doc_id", F.coalesce(bad, F.col("quality") == 0, F.col("toxic") == 1).alias("bad")).where("bad is not null")
    known = known.groupBy("doc_id").agg(F.max("bad").alias("bad")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit)
    sample = staged(docs.select("doc_id", "text").join(staged(known, "labelled"), "doc_id"), "sample")

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sides = [Counter(), Counter()]
            for text, is_bad in zip(batch["text"].fillna(""), batch["bad"]):
                sides[int(is_bad)].update(marks(text))
            n_bad = int(batch["bad"].sum())
            rows = [(m, sides[1][m], sides[0][m]) for m in sides[0].keys() | sides[1].keys()]
            yield pd.DataFrame([*rows, (None, n_bad, len(batch) - n_bad)], columns=["mark", "bad", "good"])

    counts = sample.mapInPandas(count, "mark string, bad long, good long")
    counts = staged(counts.groupBy("mark").agg(F.sum("bad").alias("bad"), F.sum("good").alias("good")), "marks")
    totals = counts.where("mark is null").first()
    if not totals:
        return {}, 0.0, 0.0
    n_bad, n_good = totals.bad, totals.good
    p, q = (F.col("bad") + 0.5) / (n_bad + 1), (F.col("good") + 0.5) / (n_good + 1)
    n, n_all = F.col("bad") + F.col("good"), n_bad + n_good
    part = lambda seen, expected: F.when(seen > 0, 2 * seen * F.log(seen / expected)).otherwise(0.0)
    g2 = part(F.col("bad"), n * n_bad / n_all) + part(F.col("good"), n * n_good / n_all)
    telling = counts.where("mark is not null").select("mark", F.abs(F.log(p / q)).alias("lift"), g2.alias("g2"), n.alias("n"))
    telling = telling.where((F.col("n") >= MIN_ROWS) & (F.col("g2") >= MIN_G2) & (F.col("lift") >= MIN_LIFT))
    places = {r.mark: i for i, r in enumerate(telling.orderBy(F.desc("g2"), "mark").limit(MAX_MARKS).collect())}

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            present = [[places[m] for m in marks(t) if m in places] for t in batch["text"].fillna("")]
            yield pd.DataFrame({"marks": present, "bad": batch["bad"]})

    rows = sample.mapInPandas(find, "marks array<int>, bad boolean").collect()  # no more than ``limit``
    weights = fitted([np.array(r.marks, int) for r in rows], np.array([r.bad for r in rows], float), len(places))
    prior = math.log((n_bad + 0.5) / (n_good + 0.5))
    return dict(zip(places, weights.tolist())), float(weights[-1]) - prior, prior


def evidence(docs: DataFrame, model: tuple[dict[str, float], float, float]) -> DataFrame:
    """``docs`` with the text replaced by ``evidence``: the log-likelihood ratio of bad to good."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def judge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        weights, without, _ = shared.value
        for batch in batches:
            values = [without + sum(weights.get(m, 0.0) for m in marks(t)) for t in batch["text"].fillna("")]
            yield batch.drop(columns="text").assign(evidence=np.array(values, float))

    rest = [(c, t) for c, t in docs.dtypes if c != "text"]
    return docs.select(*[c for c, _ in rest], "text").mapInPandas(judge, ", ".join(f"`{c}` {t}" for c, t in rest) + ", evidence double")


def _logistic(x: Column) -> Column:
    return 1 / (1 + F.exp(-x))


def _strength(groups: DataFrame, parent: str) -> float:
    """How many documents the rate of the level above is worth, from the spread of the groups' rates."""
    rate = F.col("bad") / F.col("n")
    noise = F.col(parent) * (1 - F.col(parent))
    row = groups.agg(
        F.sum(F.col("n") * (rate - F.col(parent)) ** 2).alias("spread"), F.sum(noise).alias("noise"), F.sum(F.col("n") * noise).alias("all")
    ).first()
    extra = (row.spread or 0) - (row.noise or 0)
    return min(max((row["all"] or 0) / extra, 1.0), 1e6) if extra > 0 else 1e6


def judged(docs: DataFrame, labels: DataFrame, site: Column, path: Column) -> DataFrame:
    """The quality of ``docs`` (doc_id, text): a row for each, with ``keep`` as the decision.

    Returns doc_id, site, path, evidence, site_bad and path_bad (posterior rates of bad documents, the latter
    without the document itself),
    quality (the probability that the document is good) and keep (quality of one half or more).
    Null texts are empty, null sites and paths are groups of their own. Without labels, all is kept.
    """
    model = train(docs, labels)
    named = docs.select("doc_id", "text", F.coalesce(site, F.lit("")).alias("site"), F.coalesce(path, F.lit("")).alias("path"))
    scored = staged(evidence(named, model), "evidence")
    chance = _logistic(F.col("evidence") + model[2])
    paths = staged(scored.groupBy("site", "path").agg(F.sum(chance).alias("bad"), F.count("*").alias("n")), "paths")
    overall = paths.agg(F.sum("bad") / F.sum("n")).first()[0] or 0.0
    sites = paths.groupBy("site").agg(F.sum("bad").alias("bad"), F.sum("n").alias("n")).withColumn("above", F.lit(overall))
    weight = _strength(sites, "above")
    sites = sites.select("site", ((F.col("bad") + weight * overall) / (F.col("n") + weight)).alias("site_bad"))
    paths = paths.join(sites, "site")
    weight = _strength(paths, "site_bad")
    others = F.greatest(F.lit(0.0), F.col("bad") - chance) + weight * F.col("site_bad")  # its own evidence counts once
    path_bad = others / (F.col("n") - 1 + weight)
    prior = F.log((path_bad + 1e-9) / (1 - path_bad + 1e-9))
    quality = _logistic(-F.col("evidence") - prior)
    return scored.join(staged(paths, "paths"), ["site", "path"]).select(
        "doc_id", "site", "path", "evidence", "site_bad", path_bad.alias("path_bad"), quality.alias("quality"), (quality >= 0.5).alias("keep")
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge every row of ``documents``; a source's sections are its languages."""
    docs, labels = read_parquet(spark, data_dir, "documents"), read_parquet(spark, data_dir, "labels")
    return judged(docs, labels, F.col("source"), F.col("lang"))
