"""Removing passages that repeat across documents, found with suffix arrays."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seiscope.llm.common import row_identity, staged, text_slices
from seiscope.sources.tables import read_parquet

MATCH_BYTES = 50
ANCHOR_BYTES = 16
SLICE_CHARS = 4_000_000
BUCKET_BYTES = 12_000_000  # of text that a bucket's pieces come from
SORTED_BYTES = 3_000_000  # of pieces that are sorted at a time
PIECE_STRINGS = 200  # a piece is at most this long with its last string, less than 256 bytes
POSITION_BITS = np.uint64(30)
PIECE_TYPES = np.int64, np.int32, np.uint32, np.uint8, np.uint32  # id, text, start, size and anchor, as they are sent


def named_rows() -> dict[str, Column]:
    """A row's doc_id, rows without one coming last, and a short hash of its text."""
    return row_identity() | {"text_": F.hash(F.coalesce("text", F.lit(""))).cast("long")}


def words_at(text: np.ndarray, order: str = "<u8") -> np.ndarray:
    """The eight bytes from each position of ``text`` on, as one number; zeros follow the end."""
    n = len(text) // 8 + 1
    padded = np.concatenate([text, np.zeros(16, np.uint8)])
    out = np.empty(n * 8, np.uint64)
    for k in range(8):
        out[k::8] = np.frombuffer(padded, order, n, k)
    return out[: len(text)]


def pieces(text: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Cut documents (``ends`` in ``text``) so that equal matches meet: start, end and anchor of each piece.

    Every string of MATCH_BYTES belongs to the smallest hash of ANCHOR_BYTES in it, its anchor.
    Neighbouring strings with the same anchor make a piece. Equal strings have equal anchors,
    wherever they stand.
    """
    hashes = words_at(text)  # eight bytes a position: changed in place, and let go early
    later = hashes[8:] * np.uint64(0xC2B2AE3D27D4EB4F)
    hashes *= np.uint64(0x9E3779B97F4A7C15)
    hashes[: len(later)] += later
    del later
    hashes ^= hashes >> np.uint64(29)
    hashes *= np.uint64(0xBF58476D1CE4E5B9)
    least = hashes >> POSITION_BITS
    least <<= POSITION_BITS
    least |= np.arange(len(text), dtype=np.uint64)
    width, wanted = 1, MATCH_BYTES - ANCHOR_BYTES + 1
    while width < wanted:
        step = min(width, wanted - width)
        least = np.minimum(least[:-step], least[step:]) if len(least) > step else least[:0]
        width += step
    anchor = (least & ((np.uint64(1) << POSITION_BITS) - np.uint64(1))).astype(np.int32)
    del least
    owner = np.repeat(np.arange(len(ends), dtype=np.int32), np.diff(ends, prepend=0))
    n = max(len(text) - MATCH_BYTES + 1, 0)
    start = np.flatnonzero(owner[:n] == owner[MATCH_BYTES - 1 :])  # strings within one document
    del owner
    if not len(start):
        return start, start, np.zeros(0, np.uint64)
    own = hashes[anchor[start]]  # by value, so that a run of one letter gives few pieces, not one for each position
    del hashes, anchor
    new = np.ones(len(start), bool)
    new[1:] = (own[1:] != own[:-1]) | (np.diff(start) > 1)
    place = np.arange(len(start), dtype=np.int32)
    place -= np.maximum.accumulate(place * new)  # since the piece's start
    new |= place % PIECE_STRINGS == 0
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(start)) - 1
    return start[first], start[last] + MATCH_BYTES, own[first]


def in_text_order(words: np.ndarray, at: np.ndarray) -> np.ndarray:
    """``at`` in the order of the MATCH_BYTES bytes from each place on; ``words`` has eight of them as one number.

    After the first eight bytes only places that are still equal are compared further.
    """
    order = at[np.argsort(words[at])]
    slots, key, depth = np.arange(len(order)), words[order], 8
    while depth < MATCH_BYTES:
        same = key[1:] == key[:-1]
        equal = np.append(same, False) | np.append(False, same)[: len(key)]
        slots, key = slots[equal], key[equal]
        if not len(slots):
            break
        group = np.cumsum(np.append(False, key[1:] != key[:-1])).astype(np.uint64)
        more = min((64 - int(group[-1]).bit_length()) // 8, 7)  # bytes that fit beside the group's number
        key = group << np.uint64(8 * more) | words[order[slots] + depth] >> np.uint64(64 - 8 * more)
        by = np.argsort(key)
        order[slots], key = order[slots][by], key[by]
        depth += more
    return order


def suffix_array(text: np.ndarray, wanted: np.ndarray | None = None) -> np.ndarray:
    """Positions of ``text`` in the order of what follows them, for MATCH_BYTES bytes at least.

    Those ``wanted`` (ascending; all by default) are among them, and few others.

    Two-stage sorting: only suffixes smaller than their successor are compared. The others are
    placed by one scan over the buckets of first bytes: taking suffixes in order, the one a byte
    before goes next into the bucket of its own first byte. The scan takes a bucket at a time.
    """
    n = len(text)
    if not n:
        return np.zeros(0, np.int64)
    turn = np.append(np.flatnonzero(text[1:] != text[:-1]), n - 1)  # where a run of equal bytes ends
    end = turn[np.searchsorted(turn, np.arange(n))]
    small = np.append(text, 0)[end + 1] > text[end]
    small[end == n - 1] = False
    chosen = np.flatnonzero(small)
    if wanted is not None:  # each is placed from the first small suffix at or after it
        after = np.searchsorted(chosen, wanted)
        chosen = chosen[np.unique(after[after < len(chosen)])]
    words = np.append(words_at(text, ">u8"), np.zeros(MATCH_BYTES + 8, np.uint64))
    chosen = in_text_order(words, chosen)
    bounds = np.searchsorted(text[chosen], np.arange(257))
    waiting: list[list[np.ndarray]] = [[] for _ in range(256)]
    waiting[text[-1]].append(np.array([n - 1]))

    def before(found: np.ndarray) -> np.ndarray:
        found = found[found > 0] - 1
        return found[~small[found]]

    out = []
    for c in range(256):
        large = waiting[c]
        for part in large:  # grows while it runs
            same = before(part)
            if len(same := same[text[same] == c]):
                large.append(same)
        bucket = np.concatenate([*large, chosen[bounds[c] : bounds[c + 1]]]).astype(np.int64)
        out.append(bucket)
        further = before(bucket)
        further = further[text[further] > c]
        first_bytes = text[further]
        further = further[np.argsort(first_bytes, kind="stable")]
        cuts = np.cumsum(np.bincount(first_bytes, minlength=256))
        for d in np.unique(first_bytes).tolist():
            waiting[d].append(further[cuts[d - 1] if d else 0 : cuts[d]])
    return np.concatenate(out)


def least_owner(texts: list[bytes], owners: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each MATCH_BYTES string within ``texts``, in order, the least owner of an equal one; and where each text's begin."""
    text = np.frombuffer(b"".join(texts), np.uint8)
    sizes = np.array([len(t) for t in texts], np.int64)
    counts = sizes - MATCH_BYTES + 1
    begin = np.cumsum(counts) - counts
    index = np.full(len(text), -1, np.int64)
    places = np.repeat(np.cumsum(sizes) - sizes - begin, counts) + np.arange(counts.sum())
    index[places] = np.arange(len(places))
    order = suffix_array(text, places)
    order = order[index[order] >= 0]
    words = np.append(words_at(text), np.zeros(8, np.uint64))
    differs = np.zeros(len(order), bool)
    differs[:1] = True
    for k in [*range(0, MATCH_BYTES - 7, 8), MATCH_BYTES - 8]:  # is the common prefix of neighbours long enough?
        part = words[order + k]
        differs[1:] |= part[1:] != part[:-1]
    owner = np.repeat(owners, counts)[index[order]]
    groups = np.flatnonzero(differs)
    out = np.empty(len(places), np.int64)
    out[index[order]] = np.repeat(np.minimum.reduceat(owner, groups), np.diff(np.append(groups, len(order))))
    return out, begin


def earlier(order, id_, text_, start, size, bodies: list[bytes]) -> list[pd.DataFrame]:
    """Spans of the pieces numbered in ``order``, with these ``bodies``, that another of them with a smaller id holds.

    Pieces of one anchor come by id.
    """
    distinct: dict[bytes, int] = {}
    which = np.array([distinct.setdefault(body, len(distinct)) for body in bodies], np.int64)
    _, first = np.unique(which, return_index=True)
    least, begin = least_owner(list(distinct), id_[order][first])
    id_, text_, start, size = id_[order], text_[order], start[order], size[order]
    counts = size - MATCH_BYTES + 1
    whole = np.maximum.reduceat(least, begin)[which] < id_  # every string of the piece came earlier
    rest = np.flatnonzero(~whole & (np.minimum.reduceat(least, begin)[which] < id_))
    row = np.repeat(rest, counts[rest])
    within = np.arange(len(row)) - np.repeat(np.cumsum(counts[rest]) - counts[rest], counts[rest])
    hit = least[begin[which[row]] + within] < id_[row]
    row, at = row[hit], (start[row] + within)[hit]
    return [
        pd.DataFrame({"id_": id_, "text_": text_, "start": start, "end": start + size})[whole],
        pd.DataFrame({"id_": id_[row], "text_": text_[row], "start": at, "end": at + MATCH_BYTES}),
    ]


def repeated_spans(docs: DataFrame) -> DataFrame:
    """Byte spans (id_, text_, start, end) of ``docs`` that an earlier document holds too.

    Documents are cut into pieces that meet by their anchor. Equal pieces of neighbouring rows are
    joined before the shuffle, so that a passage of many documents sends one piece from each slice.
    """
    import zstandard

    texts = docs.where(F.octet_length("text") >= MATCH_BYTES).select("text", *[c.alias(n) for n, c in named_rows().items()])
    total = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_buckets = int(total // BUCKET_BYTES + 1)

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        packer = zstandard.ZstdCompressor(level=5)
        for batch in batches:
            batch = batch.sort_values(["id_", "text_"])
            for part in text_slices(batch["text"].tolist(), SLICE_CHARS):
                own = batch.iloc[part]
                encoded = [t.encode() for t in own["text"]]
                joined, ends = b"".join(encoded), np.cumsum([len(t) for t in encoded])
                start, end, anchor = pieces(np.frombuffer(joined, np.uint8), ends)
                row = np.searchsorted(ends, start, "right")
                id_, text_ = own["id_"].to_numpy()[row], own["text_"].to_numpy()[row]
                at = start - (ends - [len(t) for t in encoded])[row]
                _, inverse, count = np.unique(anchor, return_inverse=True, return_counts=True)
                first: dict[bytes, int] = {}
                send = np.ones(len(start), bool)
                for i in np.flatnonzero(count[inverse] > 1).tolist():
                    send[i] = id_[i] <= id_[first.setdefault(joined[start[i] : end[i]], i)]
                table = pd.DataFrame({"id_": id_, "text_": text_, "start": at, "end": at + end - start})
                yield merged(table[~send]).assign(bucket=lambda t: t["start"] % n_buckets, data=None)
                bucket = (anchor % np.uint64(n_buckets)).astype(np.int64)
                chosen = np.flatnonzero(send)
                chosen = chosen[np.argsort(bucket[chosen], kind="stable")]
                own_buckets, cuts = np.unique(bucket[chosen], return_index=True)
                rows = []
                for b, some in zip(own_buckets.tolist(), np.split(chosen, cuts[1:])):
                    columns = id_[some], text_[some], at[some], end[some] - start[some], anchor[some].astype(np.uint32)
                    head = b"".join([c.astype(t).tobytes() for c, t in zip(columns, PIECE_TYPES)])
                    body = b"".join([joined[s:e] for s, e in zip(start[some].tolist(), end[some].tolist())])
                    rows.append((0, 0, 0, 0, b, packer.compress(np.int64(len(some)).tobytes() + head + body)))
                yield pd.DataFrame(rows, columns=["id_", "text_", "start", "end", "bucket", "data"])

    def match(group: pd.DataFrame) -> pd.DataFrame:
        known = group.loc[group["data"].isna(), ["id_", "text_", "start", "end"]]
        heads, bodies = [], []
        for data in group["data"].dropna():
            raw = zstandard.ZstdDecompressor().decompress(data)
            n, at, columns = int(np.frombuffer(raw, np.int64, 1)[0]), 8, []
            for kind in PIECE_TYPES:
                columns.append(np.frombuffer(raw, kind, n, at).astype(np.int64))
                at += columns[-1].size * np.dtype(kind).itemsize
            heads.append(np.stack(columns))
            bodies.append(raw[at:])
        if not heads:
            return known
        id_, text_, start, size, anchor = np.concatenate(heads, axis=1)
        joined, ends = b"".join(bodies), np.cumsum(size)
        del bodies
        order = np.lexsort([id_, anchor])
        groups = np.flatnonzero(np.diff(anchor[order], prepend=anchor[order[0]] - 1))
        lengths = np.diff(np.append(groups, len(order)))
        shared = id_[order[groups]] != id_[order[groups + lengths - 1]]
        order, lengths = order[np.repeat(shared, lengths)], lengths[shared]  # only anchors of several documents
        if not len(order):
            return known
        ends_of = np.cumsum(lengths)
        filled = np.cumsum(size[order])[ends_of - 1] // SORTED_BYTES
        table = [known]
        for part in np.split(order, ends_of[:-1][np.diff(filled) > 0]):  # equal strings have equal anchors
            table += earlier(part, id_, text_, start, size, [joined[e - s : e] for s, e in zip(size[part].tolist(), ends[part].tolist())])
        return merged(pd.concat(table))

    spans = "id_ long, text_ long, start long, end long"
    parts = texts.mapInPandas(cut, spans + ", bucket long, data binary")
    return parts.groupBy("bucket").applyInPandas(match, spans)


def merged(spans: pd.DataFrame) -> pd.DataFrame:
    """The spans with those that overlap or touch made one."""
    spans = spans.sort_values(["id_", "text_", "start"])
    if spans.empty:
        return spans
    row = spans[["id_", "text_"]].to_numpy()
    number = np.concatenate([[0], np.cumsum((row[1:] != row[:-1]).any(axis=1))])
    lift = number * (int(spans["end"].max()) + 2)
    start, reach = spans["start"].to_numpy() + lift, np.maximum.accumulate(spans["end"].to_numpy() + lift)
    first = np.flatnonzero(np.concatenate([[True], start[1:] > reach[:-1]]))
    last = np.append(first[1:], len(start)) - 1
    return spans.iloc[first].assign(end=(reach - lift)[last])


def without_repeated_passages(docs: DataFrame) -> DataFrame:
    """``docs`` (doc_id, text) without bytes of MATCH_BYTES strings that start in an earlier document.

    Returns doc_id, n_bytes, n_removed, n_spans and ``kept`` (the remaining bytes, which may cut a
    character). Strings are looked up in the texts as given. Null texts are empty. Rows with the
    same doc_id don't remove from each other; rows without doc_id come last.
    """
    spans = staged(repeated_spans(docs), "spans", arrow_rows=2000)
    spans = spans.groupBy("id_", "text_").agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans"))
    spans = spans.select("id_", "text_", F.col("spans.start").alias("starts"), F.col("spans.end").alias("ends"))
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), *[c.alias(n) for n, c in named_rows().items()])

    def remove(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, text, starts, ends in zip(batch["doc_id"], batch["text"], batch["starts"], batch["ends"]):
                text, kept, at, n_spans = text.encode(), [], 0, 0
                for start, end in zip(starts, ends) if starts is not None else ():
                    if start > at or not n_spans:
                        n_spans += 1
                        kept.append(text[at:start])
                    at = max(at, end)
                kept = b"".join([*kept, text[at:]])
                rows.append((doc_id, len(text), len(text) - len(kept), n_spans, kept))
            out = pd.DataFrame(rows, columns=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])
            yield out.astype({"doc_id": batch["doc_id"].dtype})

    joined = texts.join(spans, ["id_", "text_"], "left").select("doc_id", "text", "starts", "ends")
    return joined.mapInPandas(remove, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def deduplicated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each row of ``documents`` without passages of earlier ones, as counts and a digest."""
    kept = without_repeated_passages(read_parquet(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
