"""A manifest that proves which rows a dataset holds: one tree of digests over all sources.

Every row is a leaf. The leaves of a source, by doc_id, are hashed in runs of three until one digest
remains; the sources' digests, by name, are hashed likewise to the root. Whoever knows the root can check
a single row with the digests beside its way up.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seiscope.llm.common import staged
from seiscope.operators.ordered import running_totals

RUN = 3
FIELDS = ["doc_id", "source", "lang", "n_chars", "text"]


def digest(value: Column) -> Column:
    return F.sha2(value.cast("binary"), 256)


def field(value: Column) -> Column:
    """A value as it goes into a digest: its length in bytes and itself, or ``-`` for null."""
    text = value.cast("string")
    return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))


def leaf_digest(columns: dict[str, Column]) -> Column:
    return digest(F.concat(*[field(columns[name]) for name in FIELDS]))


def tree_levels(leaves: DataFrame) -> list[DataFrame]:
    """Hash ``leaves`` (tree, rank from 0, digest) upwards, all trees at once.

    Returns the levels from the leaves up: tree, rank, digest and, above the leaves, children, the digests in the
    run that gave it. The first row of a tree also has size, its rows at that level; a tree ends where that is 1.
    Only first rows need the size, so a tree with most of the leaves is not gathered in one task.
    """
    sizes = staged(leaves.groupBy("tree").agg(F.count(F.lit(1)).alias("size")), "tree_sizes")
    largest = sizes.agg(F.max("size")).first()[0] or 1
    first = leaves.where("rank = 0").join(sizes, "tree").select("tree", "rank", "digest", "size")
    levels = [first.unionAll(leaves.where("rank > 0").select("tree", "rank", "digest", F.lit(None).cast("bigint")))]
    while largest > 1:
        members = F.sort_array(F.collect_list(F.struct("rank", "digest")))
        rows = levels[-1].where("rank > 0 or size > 1")
        runs = rows.groupBy("tree", F.floor(F.col("rank") / RUN).alias("rank"))
        runs = runs.agg(F.ceil(F.max("size") / RUN).alias("size"), members["digest"].alias("children"))
        levels.append(staged(runs.withColumn("digest", digest(F.array_join("children", ""))), "manifest"))
        largest = -(-largest // RUN)
    return levels


def tree_roots(levels: list[DataFrame]) -> DataFrame:
    """tree, digest and height (levels above the leaves) of every root."""
    tops = [level.where("size = 1").select("tree", "digest", F.lit(h).alias("height")) for h, level in enumerate(levels)]
    return reduce(DataFrame.unionAll, tops)


def paths_to_leaves(roots: DataFrame, levels: list[DataFrame]) -> DataFrame:
    """The siblings met between each leaf and the top: tree, rank, top and path, an array from the leaf upwards.

    ``roots`` has tree, digest, height and path, what lies above it. The records of a level (a digest and its
    children) are looked up by digest, so equal parts are stored once. The digits of a leaf's rank choose the
    child to go on with; the children not chosen, ``left`` and ``right`` of it, are the next part of the path.
    """
    start = roots.select("tree", F.lit(0).cast("bigint").alias("rank"), "digest", F.col("digest").alias("top"), "path", "height")
    below = start.where(F.col("height") == len(levels) - 1).drop("height")
    for height in range(len(levels) - 1, 0, -1):
        records = levels[height].select("digest", "children").dropDuplicates(["digest"])
        children = F.transform(
            "children",
            lambda child, digit: F.struct(
                (F.col("rank") * RUN + digit).alias("rank"),
                child.alias("digest"),
                F.array_join(F.slice("children", F.lit(1), digit), "").alias("left"),
                F.array_join(F.slice("children", digit + 2, F.lit(RUN)), "").alias("right"),
            ),
        )
        chosen = below.join(records, "digest").select("tree", "top", "path", F.explode(children).alias("child"))
        below = chosen.select(
            "tree",
            "child.rank",
            "child.digest",
            "top",
            F.array_append("path", F.struct("child.left", "child.right")).alias("path"),
        ).unionAll(start.where(F.col("height") == height - 1).drop("height"))
    return below.select("tree", "rank", "top", F.reverse("path").alias("path"))


def folded(leaf: Column, path: Column) -> Column:
    """The digest at the top of ``path`` when it starts at ``leaf``."""
    return F.aggregate(path, leaf, lambda low, beside: digest(F.concat(beside["left"], low, beside["right"])))


def ranked(rows: DataFrame, order: list[str], by: list[str]) -> DataFrame:
    return running_totals(rows, order, {"rank": F.lit(1)}, by).withColumn("rank", F.col("rank") - 1)


def proofs(docs: DataFrame, tampered: Column) -> DataFrame:
    """Build the manifest of ``docs`` and check every row whose text has become ``tampered`` since.

    Returns doc_id, leaf, subroot (of the source), root, proof_sha256 (of all siblings from the leaf upwards),
    folded_root (what the changed row and its siblings give) and verified, whether that is the root. Null
    values, a null source among them, are values of their own. Rows without a doc_id come first in their
    source, and rows that share one are ordered by their digest; equal rows each have their place. An
    empty table gives no rows, and columns other than the five hashed ones play no part.
    """
    now = {name: F.col(name) for name in FIELDS}
    leaf, changed = leaf_digest(now), leaf_digest(now | {"text": tampered})
    name = F.when(F.col("source").isNull(), "-").otherwise(F.concat(F.lit(":"), "source"))
    is_changed = ~tampered.eqNullSafe(F.col("text"))
    rows = docs.select(name.alias("tree"), "doc_id", leaf.alias("digest"), F.when(is_changed, changed).alias("changed"))
    leaves = staged(ranked(staged(rows, "leaves"), ["doc_id", "digest"], ["tree"]), "leaves")
    levels = tree_levels(leaves.select("tree", "rank", "digest"))

    subroots = tree_roots(levels).select("digest", "height", F.col("tree").alias("source_tree"), F.lit("").alias("tree"))
    sources = staged(ranked(staged(subroots, "subroots"), ["source_tree"], ["tree"]), "subroots")
    upper = tree_levels(sources.select("tree", "rank", "digest"))
    top = tree_roots(upper).withColumn("path", F.array().cast("array<struct<left:string,right:string>>"))
    root = F.lit((top.first() or {"digest": None})["digest"]).cast("string")
    above = paths_to_leaves(top, upper).join(sources.drop("tree"), "rank")
    above = staged(above.select(F.col("source_tree").alias("tree"), "digest", "height", F.reverse("path").alias("path")), "paths")

    found = leaves.join(paths_to_leaves(above, levels), ["tree", "rank"])
    siblings = F.array_join(F.transform("path", lambda s: F.concat(s["left"], s["right"])), "")
    found = found.select(
        "doc_id",
        F.col("digest").alias("leaf"),
        F.col("top").alias("subroot"),
        root.alias("root"),
        digest(siblings).alias("proof_sha256"),
        folded(F.coalesce("changed", "digest"), F.col("path")).alias("folded_root"),
    )
    return found.withColumn("verified", F.col("folded_root") == F.col("root"))
