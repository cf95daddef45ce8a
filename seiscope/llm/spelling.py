"""Rare spellings grouped under the frequent word that they differ from by one letter."""

from __future__ import annotations

import math
import os
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seiscope.llm.common import staged

WORD = re.compile("[A-Za-zÀ-ÿ]+")
MIN_LETTERS = 6
MIN_COUNT = 5
FORM_FACTOR = 5
# Letters counted at each level of the trie; all others count with the last.
LEVELS = [*"etaniorshldugcwbfmpy", "vkjqxz"]
WIDTH = 48
PART_WORDS = 4000
COUNTED_WORDS = 500_000
SEARCHED_AT_ONCE = 100_000


def words_of(text: str) -> list[str]:
    """The runs of Latin letters in ``text``, A-Z lower-cased."""
    return WORD.findall(text.encode().lower().decode())


def word_counts(docs: DataFrame, min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT) -> DataFrame:
    """word and n: how often each run of Latin letters, A-Z lower-cased, occurs in ``docs`` (text)."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found: Counter[str] = Counter()
        for batch in batches:
            for text in batch["text"].dropna():
                found.update(words_of(text))
            if len(found) > COUNTED_WORDS:
                yield pd.DataFrame(found.items(), columns=["word", "n"], dtype=object)
                found.clear()
        yield pd.DataFrame(found.items(), columns=["word", "n"], dtype=object)

    partial = docs.select("text").mapInPandas(count, "word string, n long").where(F.length("word") >= min_letters)
    return partial.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


class LetterTrie:
    """Words arranged by how often the letters of each level occur in them.

    A word one edit away has at most one letter too many and one too few, so a search goes down from the
    root with a budget of one surplus and one missing letter. Leaves hold words with the same letters in
    any order; those are compared letter by letter.
    """

    def __init__(self, words: list[str]):
        self.words, self.letters, self.sides = words, letters_of(words), sides_of(words)
        counts = level_counts(words)
        self.order = np.lexsort(counts.T[::-1])
        ordered = counts[self.order]
        self.base = int(ordered.max(initial=0)) + 3
        node = np.zeros(len(words), np.int64)
        self.children = []
        for level in range(len(LEVELS)):
            # A child is its parent's number and its own count; children are numbered in that order.
            keys, node = np.unique(node * self.base + ordered[:, level] + 1, return_inverse=True)
            self.children.append(keys)
        self.ends = np.searchsorted(node, np.arange(node[-1] + 2)) if len(words) else np.zeros(1, np.int64)

    def candidates(self, counts: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Searched words (rows of ``counts``) and the stored words in the leaves they reach."""
        zero = np.zeros(len(counts), np.int64)
        waiting = [(0, np.arange(len(counts)), zero, zero.astype(bool), zero.astype(bool))]
        while waiting:
            level, word, node, surplus, missing = waiting.pop()
            if len(word) > SEARCHED_AT_ONCE:
                half = len(word) // 2
                waiting += [(level, *(x[part] for x in (word, node, surplus, missing))) for part in (slice(half), slice(half, None))]
            elif level == len(LEVELS):
                sizes = self.ends[node + 1] - self.ends[node]
                inside = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
                yield np.repeat(word, sizes), self.order[np.repeat(self.ends[node], sizes) + inside]
            elif len(word):
                keys = self.children[level]
                for change, allowed in ((-1, ~missing), (0, slice(None)), (1, ~surplus)):
                    some, count = word[allowed], counts[word[allowed], level] + change
                    wanted = node[allowed] * self.base + np.minimum(count, self.base - 2) + 1
                    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
                    there = (keys[at] == wanted) & (count < self.base - 2)
                    spent = (surplus[allowed][there] | (change > 0), missing[allowed][there] | (change < 0))
                    waiting.append((level + 1, some[there], at[there], *spent))

    def near(self, words: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pairs of a place in ``words`` and the place of a stored word exactly one edit away."""
        letters, sides = letters_of(words), sides_of(words)
        for some, stored in self.candidates(level_counts(words)):
            for at in range(0, len(some), SEARCHED_AT_ONCE):
                a, b = some[at : at + SEARCHED_AT_ONCE], stored[at : at + SEARCHED_AT_ONCE]
                like = np.flatnonzero(((sides[a] == self.sides[b]) | (sides[a] < 0) | (self.sides[b] < 0)).any(axis=1))
                a, b = a[like], b[like]
                found = one_edit_apart(letters[a], self.letters[b])
                for i in np.flatnonzero((np.char.str_len(letters[a]) == WIDTH) | (np.char.str_len(self.letters[b]) == WIDTH)):
                    found[i] = long_words_one_edit_apart(words[a[i]], self.words[b[i]])
                yield a[found], b[found]


def sides_of(words: list[str]) -> np.ndarray:
    """The first and the last three letters of each word as numbers, -1 in words of less than six.

    One edit leaves one of the two as it was, unless the word is too short for both.
    """
    sides = [b"\0" + (w[:3] + "\0" + w[-3:]).encode("latin-1") if len(w) > 5 else b"\xff" * 8 for w in words]
    return np.frombuffer(b"".join(sides), ">i4").reshape(-1, 2).astype(np.int32)


def letters_of(words: list[str]) -> np.ndarray:
    """The words' first letters, one byte each; longer words are compared apart."""
    return np.array([w[:WIDTH].encode("latin-1") for w in words], f"S{WIDTH}")


def one_edit_apart(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether the words ``a[i]`` and ``b[i]`` differ by one inserted, deleted or replaced letter."""
    sizes = np.char.str_len(a), np.char.str_len(b)
    swap = sizes[0] > sizes[1]
    shorter, longer = np.where(swap, b, a), np.where(swap, a, b)
    x, y = (w.view(np.uint8).reshape(-1, WIDTH) for w in (shorter, longer))
    differs, shifted = x != y, x[:, :-1] != y[:, 1:]
    first = np.where(differs.any(axis=1), differs.argmax(axis=1), WIDTH)
    last = np.where(shifted.any(axis=1), WIDTH - 2 - shifted[:, ::-1].argmax(axis=1), -1)
    change = np.abs(sizes[0] - sizes[1])
    return np.where(change == 0, differs.sum(axis=1) == 1, (change == 1) & (last < first))


def long_words_one_edit_apart(a: str, b: str) -> bool:
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    same = len(os.path.commonprefix([a, b]))
    return a[same + (len(a) >= len(b)) :] == b[same + (len(b) >= len(a)) :]


def level_counts(words: list[str]) -> np.ndarray:
    """For each word how many letters belong to each level."""
    level_of = np.full(256, len(LEVELS) - 1)  # other letters count with the last
    for i, group in enumerate(LEVELS):
        level_of[list(group.encode())] = i
    letters = np.frombuffer("".join(words).encode("latin-1"), np.uint8)
    word = np.repeat(np.arange(len(words)), [len(w) for w in words])
    counts = np.bincount(word * len(LEVELS) + level_of[letters], minlength=len(words) * len(LEVELS))
    return counts.reshape(len(words), len(LEVELS))


def near_words(words: DataFrame) -> DataFrame:
    """For each of ``words`` (word, n) with a near word: n_near, and form and form_n, the most frequent one.

    The counts of the first levels name a part of the trie, held by one task. A word looks for others in its own
    part and in those that one surplus or missing letter leads to; of two parts only the lower one's words are
    sent to the other. The more words there are, the more levels name a part, so that parts stay small.
    """
    depth = max(1, min(len(LEVELS) - 2, round(math.log(max(1, words.count() / PART_WORDS), 2.5))))
    counts = [F.length("word") - F.length(F.translate("word", group, "")) for group in LEVELS[:depth]]
    steps = [{i: 1} for i in range(depth)] + [{i: 1, j: -1} for i in range(depth) for j in range(i + 1, depth)]
    parts = [F.array(*[c + step.get(i, 0) for i, c in enumerate(counts)]) for step in [{}, *steps]]
    sent = words.select("word", "n", F.posexplode(F.array(*parts)).alias("step", "part")).where(F.array_min("part") >= 0)

    def search(rows: pd.DataFrame) -> pd.DataFrame:
        own = rows[rows["step"] == 0]
        everyone = pd.concat([own, rows[rows["step"] > 0]], ignore_index=True)
        names, n = everyone["word"].tolist(), everyone["n"].to_numpy()
        words = np.array([*names, None], object)[:-1]
        best = np.full(len(names), -1)
        near = np.zeros(len(names), np.int64)
        # Words by count; of equals the one first by code points is last and counts as the best.
        backwards = np.array(sorted(range(len(names)), key=names.__getitem__, reverse=True), np.int64)
        by_rank = backwards[np.argsort(n[backwards], kind="stable")]
        rank = by_rank.argsort()
        for a, b in LetterTrie(names[: len(own)]).near(names) if len(own) else []:
            foreign = a >= len(own)
            for word, other in ((a, b), (b[foreign], a[foreign])):
                near += np.bincount(word, minlength=len(names))
                np.maximum.at(best, word, rank[other])
        with_near = np.flatnonzero(near)
        form = by_rank[best[with_near]]
        found = {"word": words[with_near], "n_near": near[with_near], "form": words[form], "form_n": n[form]}
        return pd.DataFrame(found, dtype=object)

    found = sent.groupBy("part").applyInPandas(search, "word string, n_near long, form string, form_n long")
    best = F.min(F.struct((-F.col("form_n")).alias("less"), "form"))
    found = found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best"))
    return found.select("word", "n_near", "best.form", (-F.col("best.less")).alias("form_n"))


def spelling_variants(words: DataFrame, factor: int = FORM_FACTOR) -> DataFrame:
    """Group ``words`` (word, n) under the words that they are likely variants of.

    Two words are near if they differ by one letter inserted, deleted or replaced. A word's form is its most
    frequent near word (of equals the first by code points) if that occurs at least ``factor`` times as often.
    Returns every word with form, root (the last word that the forms lead to, the word itself without a form), n,
    n_near and form_n. Words are distinct and made of characters up to U+00FF; an empty table gives no rows.
    """
    words = staged(words, "words", arrow_rows=10_000)
    found = staged(near_words(words), "near_words", arrow_rows=10_000).withColumnRenamed("word", "near")
    joined = words.join(found, words["word"] == found["near"], "left").drop("near")
    is_form = F.col("form_n") >= F.col("n") * factor
    joined = joined.withColumns({c: F.when(is_form, F.col(c)) for c in ("form", "form_n")})
    joined = staged(joined.withColumn("n_near", F.coalesce("n_near", F.lit(0))), "forms", arrow_rows=10_000)

    # Each form is ``factor`` times as frequent as the word before it, which bounds the length of a chain.
    roots = joined.where(F.col("form").isNotNull()).select("word", F.col("form").alias("root"))
    longest = math.log(joined.agg(F.max("n")).first()[0] or 1, factor)
    for _ in range(math.ceil(math.log2(max(1.0, longest)))):
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = staged(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "roots")
    joined = joined.join(roots, "word", "left")
    return joined.select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
