"""Fuzzy term expansion: query words to vocabulary words within an automatic edit distance.

Insertion, deletion, substitution and swapping two neighbours each cost 1 (optimal string
alignment). The allowed distance k depends on the query word's length in code points: 0 up to
2, 1 for 3 to 5, 2 from 6.

Candidates come from an equi-join on deletion neighbourhoods: if two words are within k edits,
deleting at most k characters from each yields a common string. Both sides are exploded into
those strings and joined on them, so no query word is ever paired with the whole vocabulary.
The exact distance is then computed on the candidate pairs only.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

MAX_EXPANSIONS = 50


def auto_edits(length: Column) -> Column:
    """The allowed distance for a query word of ``length`` code points."""
    return F.when(length <= 2, F.lit(0)).when(length <= 5, F.lit(1)).otherwise(F.lit(2))


def _one_deletion(w: Column) -> Column:
    n = F.length(w)
    return F.transform(
        F.filter(F.sequence(F.lit(1), F.greatest(n, F.lit(1))), lambda i: i <= n),
        lambda i: F.concat(F.substring(w, F.lit(1), i - 1), F.substring(w, i + 1, n)),
    )


def deletion_variants(w: Column, k: Column | int) -> Column:
    """The word and every string made by deleting up to ``k`` (at most 2) characters."""
    kk = F.lit(k) if isinstance(k, int) else k
    one = F.array_distinct(F.concat(F.array(w), _one_deletion(w)))
    two = F.array_distinct(F.concat(one, F.flatten(F.transform(one, _one_deletion))))
    return F.when(kk <= 0, F.array(w)).when(kk == 1, one).otherwise(two)


def _make_osa_distance():
    # Built inside a function so that Spark ships it to Python workers by value: workers then
    # need no import of this package.
    def osa_distance(a: str, b: str) -> int:
        """Optimal string alignment distance between two strings (code points)."""
        la, lb = len(a), len(b)
        prev2: list[int] = []
        prev = list(range(lb + 1))
        for i in range(1, la + 1):
            cur = [i] + [0] * lb
            for j in range(1, lb + 1):
                cost = 0 if a[i - 1] == b[j - 1] else 1
                v = min(prev[j] + 1, cur[j - 1] + 1, prev[j - 1] + cost)
                if i > 1 and j > 1 and a[i - 1] == b[j - 2] and a[i - 2] == b[j - 1]:
                    v = min(v, prev2[j - 2] + 1)
                cur[j] = v
            prev2, prev = prev, cur
        return prev[lb]

    return osa_distance


osa_distance_py = _make_osa_distance()


def _make_osa_within():
    def osa_within(a: str, b: str, most: int) -> int:
        """The distance of two strings if it is at most ``most``, else ``most`` + 1.

        Equal ends are cut off first. Only places at most ``most`` apart can then be aligned, so the work
        grows with the length of the strings and not with its square.
        """
        start, la, lb = 0, len(a), len(b)
        while start < min(la, lb) and a[start] == b[start]:
            start += 1
        while min(la, lb) > start and a[la - 1] == b[lb - 1]:
            la, lb = la - 1, lb - 1
        a, b, far = a[start:la], b[start:lb], most + 1
        la, lb = len(a), len(b)
        if abs(la - lb) > most:
            return far
        prev2: dict[int, int] = {}
        prev = {j: j for j in range(min(lb, most) + 1)}
        for i in range(1, la + 1):
            cur: dict[int, int] = {}
            for j in range(max(0, i - most), min(lb, i + most) + 1):
                v = min(prev.get(j, far) + 1, cur.get(j - 1, far) + 1)
                if j:
                    v = min(v, prev.get(j - 1, far) + (a[i - 1] != b[j - 1]))
                if i > 1 and j > 1 and a[i - 1] == b[j - 2] and a[i - 2] == b[j - 1]:
                    v = min(v, prev2.get(j - 2, far) + 1)
                cur[j] = v
            if min(*cur.values(), *prev.values(), far) > most:
                return far
            prev2, prev = prev, cur
        return min(prev[lb], far)

    return osa_within


osa_within_py = _make_osa_within()


def _make_osa_udf(distance):
    def batch(a: pd.Series, b: pd.Series, most: pd.Series) -> pd.Series:
        return pd.Series([distance(x, y, k) for x, y, k in zip(a, b, most)], dtype="int32")

    return F.pandas_udf(batch, T.IntegerType())


# Vectorised (Arrow batch) optimal string alignment distance up to a limit, for candidate pairs only.
osa_within = _make_osa_udf(osa_within_py)


def expand_terms(
    queries: DataFrame,
    vocabulary: DataFrame,
    query_cols: list[str],
    max_expansions: int = MAX_EXPANSIONS,
) -> DataFrame:
    """Expansions of query words to vocabulary terms.

    ``queries`` holds ``query_word`` (and the columns in ``query_cols``, for example a field
    name, that must also match the vocabulary); ``vocabulary`` holds ``term``, ``df`` and the
    same ``query_cols``. Returns per query word the kept terms with ``distance``, ``weight`` =
    1 - distance / min(len(query), len(term)), ``df`` and ``df_blended`` = the largest df among
    the kept terms. At most ``max_expansions`` per query word: smallest distance, then term.
    """
    keys = list(query_cols)
    q = queries.select(*keys, "query_word").distinct().withColumn("_k", auto_edits(F.length("query_word")))
    qv = q.select(*keys, "query_word", "_k", F.explode(deletion_variants(F.col("query_word"), F.col("_k"))).alias("_var"))
    # Only vocabulary terms whose length can be within reach of some query word are exploded.
    lengths = q.select(F.length("query_word").alias("_ql"), "_k").distinct()
    reach = lengths.select(F.explode(F.sequence(F.col("_ql") - F.col("_k"), F.col("_ql") + F.col("_k"))).alias("_tl")).distinct()
    v = vocabulary.join(F.broadcast(reach), F.length("term") == F.col("_tl"), "left_semi")
    vv = v.select(*keys, "term", "df", F.explode(deletion_variants(F.col("term"), 2)).alias("_var"))
    cand = qv.join(vv, [*keys, "_var"]).select(*keys, "query_word", "_k", "term", "df").distinct()
    cand = cand.where(F.abs(F.length("term") - F.length("query_word")) <= F.col("_k"))
    scored = cand.withColumn("distance", osa_within(F.col("query_word"), F.col("term"), F.col("_k"))).where(
        F.col("distance") <= F.col("_k")
    )
    w = Window.partitionBy(*keys, "query_word").orderBy(F.col("distance").asc(), F.col("term").asc())
    kept = scored.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= max_expansions)
    kept = kept.withColumn(
        "weight",
        F.lit(1.0) - F.col("distance") / F.least(F.length("query_word"), F.length("term")).cast("double"),
    ).withColumn("df_blended", F.max("df").over(Window.partitionBy(*keys, "query_word")))
    return kept.select(*keys, "query_word", "term", F.col("distance").cast("int"), "weight", F.col("df").cast("bigint"), F.col("df_blended").cast("bigint"))
