"""Packing documents into fixed-length training sequences by the sum-of-squares rule."""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seiscope.llm.common import staged, text_slices
from seiscope.sources.tables import read_parquet

SEQUENCE_TOKENS = 2048
SEPARATOR_ID = 0
GROUP_PIECES = 20_000
CACHED_WORDS = 700_000
PUNCTUATION = "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"


class Slots(dict):
    """Numbers words in the order of their first use and lists the new ones."""

    def __init__(self):
        self.new: list[str] = []

    def __missing__(self, word: str) -> int:
        self.new.append(word)
        self[word] = slot = len(self)
        return slot


def is_plain(word: str) -> bool:
    """Whether ``word`` has Latin letters only, which the tokenizer never splits before encoding.

    The capital dotted I is lower-cased to two characters, at which the tokenizer splits a word.
    """
    return word.isalpha() and (word.isascii() or max(word) < "ɐ" and "İ" not in word)


class WordEncoder:
    """Token ids of texts, encoding each distinct word once.

    The tokenizer never joins characters across white space, so the ids of a text are those of
    its words in order. Words are kept with their ids in flat arrays; the store is emptied once it
    holds ``CACHED_WORDS`` words.
    """

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(definition)
        vocabulary = self.tokenizer.get_vocab()
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends_word[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
        self.forget()

    def forget(self) -> None:
        self.slots = Slots()
        self.parts: dict[str, bytes] = {"": b""}  # four bytes for each id
        self.ids = np.zeros(0, np.uint32)
        self.ends = np.zeros(1, np.int64)

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all ``texts`` in one array, and how many belong to each."""
        if len(self.slots) > CACHED_WORDS:
            self.forget()
        words = [t.replace("\n", " ").split(" ") for t in texts]
        sizes = np.array([len(ws) for ws in words], np.int64)
        slots = np.fromiter(map(self.slots.__getitem__, chain.from_iterable(words)), np.int64, sizes.sum())
        if self.slots.new:
            self.learn(self.slots.new)
            self.slots.new = []
        starts = self.ends[slots]
        lengths = self.ends[slots + 1] - starts
        ends = np.cumsum(lengths)
        ids = self.ids[np.repeat(starts - ends + lengths, lengths) + np.arange(lengths.sum())]
        bounds = np.concatenate([[0], ends])[np.concatenate([[0], np.cumsum(sizes)])]
        return ids, np.diff(bounds)

    def learn(self, words: list[str]) -> None:
        """Add the ids of ``words``, the next slots. Punctuation at a word's end is encoded apart."""
        cores, tails = [], []
        for w in words:
            core = w.rstrip(PUNCTUATION)
            if is_plain(core):
                cores.append(core.lower() if core.isascii() else core)
                tails.append(w[len(core) :])
            else:
                cores.append(w)
                tails.append("")
        self.encode_parts({*cores, *tails} - self.parts.keys())
        get = self.parts.__getitem__
        ids = [x for pair in zip(map(get, cores), map(get, tails)) for x in pair]
        lengths = np.fromiter(map(len, ids), np.int64, len(ids)).reshape(-1, 2).sum(axis=1) // 4
        self.ends = np.concatenate([self.ends, self.ends[-1] + np.cumsum(lengths)])
        self.ids = np.concatenate([self.ids, np.frombuffer(b"".join(ids), np.uint32)])

    def encode_parts(self, parts: set[str]) -> None:
        plain = [p for p in parts if is_plain(p)]
        other = [p for p in parts if not is_plain(p)]
        for i in range(0, len(plain), 2000):
            some = plain[i : i + 2000]
            ids = np.array(self.tokenizer.encode(" ".join(some), add_special_tokens=False).ids, np.uint32)
            cuts = [0, *((np.flatnonzero(self.ends_word[ids]) + 1) * 4).tolist()]
            if len(cuts) != len(some) + 1:  # a word was split after all
                other += some
                continue
            joined = ids.tobytes()
            self.parts.update(zip(some, (joined[a:b] for a, b in zip(cuts, cuts[1:]))))
        encoded = self.tokenizer.encode_batch(other, add_special_tokens=False)
        self.parts.update((p, np.array(e.ids, np.uint32).tobytes()) for p, e in zip(other, encoded))


def tokenize_pieces(
    docs: DataFrame, tokenizer_file: str, size: int = SEQUENCE_TOKENS, with_ids: bool = False
) -> DataFrame:
    """Cut every document (its token ids, then the separator id) into pieces of at most ``size``.

    Returns doc_id, piece, start, length, ids_crc32 (of the little-endian unsigned 32-bit ids)
    and, on request, the ids themselves. A null text is an empty one: a single separator. Only
    documents longer than ``size`` are cut.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        shared = docs.sparkSession.sparkContext.broadcast({"definition": f.read()})

    def pieces(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = shared.value  # stays in the worker between tasks, and the known words with it
        encoder = held.get("encoder") or held.setdefault("encoder", WordEncoder(held["definition"]))
        for batch in batches:
            texts = batch["text"].fillna("").tolist()
            for part in text_slices(texts, 2_000_000):
                ids, counts = encoder.encode(texts[part])
                rows, at = [], 0
                for doc_id, n in zip(batch["doc_id"].iloc[part], counts.tolist()):
                    own = np.append(ids[at : at + n], np.uint32(SEPARATOR_ID)).astype("<u4")
                    at += n
                    for k, start in enumerate(range(0, n + 1, size)):
                        cut = own[start : start + size]
                        rows.append((doc_id, k, start, len(cut), zlib.crc32(cut), cut.tolist() if with_ids else None))
                out = pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32", "ids"])
                yield out if with_ids else out.drop(columns="ids")

    columns = "doc_id long, piece int, start long, length long, ids_crc32 long"
    return docs.select("doc_id", "text").mapInPandas(pieces, columns + ", ids array<long>" * with_ids)


def place_by_squares(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence and offset of each item, placed one by one by the sum-of-squares rule.

    ``open_[g]`` counts the open sequences with ``g`` free places. An item goes into the sequence
    after which the sum of the squared counts is smallest; a new one is opened when nothing fits.
    Ties go to the tightest fit.
    """
    open_ = np.zeros(capacity + 1)
    closed = np.full(capacity + 1, np.inf)  # added where no sequence has that gap
    members: list[list[int]] = [[] for _ in range(capacity + 1)]
    sequence, offset, used = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64), 0
    for i, size in enumerate(lengths.tolist()):
        change = open_[: capacity - size + 1] - open_[size:] + 1 + closed[size:]
        change[0] -= 0.5  # a full sequence is counted no more
        gap = int(change.argmin()) + size
        if change[gap - size] == np.inf:
            sequence[i], offset[i], gap = used, 0, capacity
            used += 1
        else:
            sequence[i], offset[i] = members[gap].pop(), capacity - gap
            open_[gap] -= 1
            if not members[gap]:
                closed[gap] = np.inf
        if rest := gap - size:
            members[rest].append(int(sequence[i]))
            open_[rest] += 1
            closed[rest] = 0
    return sequence, offset


def pack_pieces(pieces: DataFrame, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """Add sequence_id and offset to ``pieces`` (doc_id, piece, length and any other columns).

    Whole-sequence pieces stand alone. The rest are dealt by their hash into groups of about
    ``GROUP_PIECES``, and each group is packed longest first, so that a task holds one group
    whatever the input's size; a group leaves a few sequences partly filled at most. Equal rows
    get places of their own. ``pieces`` is read twice and should be stored.
    """
    groups = max(1, round(pieces.where(F.col("length") < size).count() / GROUP_PIECES))
    group = F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(groups)).cast("long")

    def pack(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["length", "doc_id", "piece", "ids_crc32"], ascending=[False, True, True, True])
        sequence, offset = place_by_squares(rows["length"].to_numpy(), size)
        return rows.assign(sequence_id=sequence * groups + rows["group_"], offset=offset).drop(columns="group_")

    schema = ", ".join(f"`{n}` {t}" for n, t in pieces.dtypes) + ", sequence_id long, offset long"
    return pieces.withColumn("group_", group).groupBy("group_").applyInPandas(pack, schema)


def training_sequences(packed: DataFrame) -> DataFrame:
    """The token ids of each sequence, from packed pieces that carry their ids."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    return packed.groupBy("sequence_id").agg(F.flatten(F.transform(parts, lambda p: p["ids"])).alias("ids"))


def pack_documents(docs: DataFrame, tokenizer_file: str, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """Pack ``docs`` (doc_id, text) into sequences of at most ``size`` tokens: one row per piece."""
    return pack_pieces(staged(tokenize_pieces(docs, tokenizer_file, size), "pieces"), size)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place every document of ``documents`` in training sequences of 2048 tokens."""
    docs = read_parquet(spark, data_dir, "documents")
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
