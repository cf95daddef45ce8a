"""Scoring texts with a hierarchical Pitman-Yor language model.

Every word has a restaurant that seats the words that followed it. New tables there draw from a coarser
model, in which frequent words are symbols of their own and all others share one. That model has a
restaurant for each preceding symbol, whose tables are customers of one parent restaurant; what the shared
symbol stands for is drawn from a restaurant of all rare words. Seatings are sampled by Gibbs and the
predictive probabilities averaged over the samples.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seiscope.llm.common import staged, text_slices
from seiscope.llm.language import is_held_out
from seiscope.sources.tables import read_parquet

SYMBOLS = 500  # a word needs one token in so many for a symbol of its own, so there are no more
GROUP_TOKENS = 2_000_000  # tokens whose pairs of words are seated together
BLOCK_CHARS = 8_000_000
STRENGTH = 1.0
BURN_IN, SAMPLES = 3, 6


class Shares(NamedTuple):
    """How pairs of words are shared out to groups; a frequent word's restaurant takes several."""

    groups: int
    frequent: np.ndarray  # sorted word hashes
    parts: np.ndarray  # groups that seat any other word's followers (1), then those of each frequent word


class Model(NamedTuple):
    symbols: np.ndarray  # sorted word hashes; symbol 0 is any other word
    transitions: np.ndarray  # log10 probability of a symbol after another
    rare_counts: np.ndarray
    rare: np.ndarray  # log10 probability of a rare word by its count
    tokens: int
    words: int


def blocks(docs: DataFrame) -> DataFrame:
    """Texts as numbers: a row for each few thousand documents, with its distinct words' hashes.

    ``tokens`` has each token's place among ``words``. A text's end is a token, with hash 0.
    ``counts`` are the words' tokens in documents that aren't ``held_out``.
    """

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        import xxhash

        for batch in batches:
            for part in text_slices(batch["text"].tolist(), BLOCK_CHARS):
                own = batch.iloc[part]
                slots: dict[bytes, int] = {b"": 0}
                texts = []
                for text in own["text"]:
                    words = text.encode().lower().split()
                    texts.append(np.array([*[slots.setdefault(w, len(slots)) for w in words], 0], np.int32))
                tokens, lengths = np.concatenate(texts), np.array([len(t) for t in texts])
                hashes = np.array([0, *[xxhash.xxh64_intdigest(w) or 1 for w in list(slots)[1:]]], np.uint64).view(np.int64)
                learned = np.repeat(~own["held_out"].to_numpy(bool), lengths)
                yield pd.DataFrame(
                    {
                        "block": [uuid.uuid4().hex],
                        "doc_ids": [own["doc_id"].astype("Int64").astype(object).where(own["doc_id"].notna(), None).tolist()],
                        "held_out": [own["held_out"].tolist()],
                        "lengths": [lengths],
                        "words": [hashes],
                        "counts": [np.bincount(tokens[learned], minlength=len(slots))],
                        "tokens": [zlib.compress(tokens.tobytes(), 1)],
                    }
                )

    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), is_held_out(F.col("doc_id"), fold=1).alias("held_out"))
    schema = "block string, doc_ids array<long>, held_out array<boolean>, lengths array<long>, words array<long>, counts array<long>, tokens binary"
    return texts.mapInPandas(encode, schema)


def symbols_of(words: np.ndarray, symbols: np.ndarray) -> np.ndarray:
    place = np.minimum(np.searchsorted(symbols, words), len(symbols) - 1)
    return np.where(symbols[place] == words, place + 1, 0)


def preceding(tokens: np.ndarray) -> np.ndarray:
    """The token before each one; a text follows the end of another."""
    return np.concatenate([tokens[-1:], tokens[:-1]])


def transition_counts(coded: DataFrame, symbols: np.ndarray) -> np.ndarray:
    """How often each symbol follows each other one in the texts learned from."""
    n = len(symbols) + 1

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(n * n, np.int64)
        for batch in batches:
            for words, tokens, lengths, held_out in zip(batch["words"], batch["tokens"], batch["lengths"], batch["held_out"]):
                coded = symbols_of(words, symbols)[np.frombuffer(zlib.decompress(tokens), np.int32)]
                before = preceding(coded)
                learned = np.repeat(~np.array(held_out, bool), lengths)
                total += np.bincount(before[learned] * n + coded[learned], minlength=n * n)
        cells = np.flatnonzero(total)
        yield pd.DataFrame({"cell": cells, "n": total[cells]})

    cells = coded.select("words", "tokens", "lengths", "held_out").mapInPandas(count, "cell long, n long")
    out = np.zeros(n * n)
    for row in staged(cells.groupBy("cell").agg(F.sum("n").alias("n")), "transitions", arrow_rows=2).collect():  # n * n at most
        out[row.cell] = row.n
    return out.reshape(n, n)


def seat(customers: np.ndarray, base: np.ndarray, strength: np.ndarray, discount: float, rng: np.random.Generator) -> np.ndarray:
    """Tables that each dish's customers take, seated anew given the base probability of the dish.

    ``strength`` is the chance weight of a new table elsewhere in the restaurant. Customers come one
    by one up to the fiftieth, then in groups of a twentieth of those seated.
    """
    tables = (customers > 0).astype(float)
    left = np.flatnonzero(customers > 1)
    waiting, base, strength = (np.broadcast_to(a, customers.shape).ravel()[left] for a in (customers, base, strength))
    taken, seated = np.ones(len(left)), 1.0
    while len(left):
        group = max(1.0, seated // 20) if seated >= 50 else 1.0
        new = (strength + discount * taken) * base
        chance = new / (new + np.maximum(seated - discount * taken, 1e-9))
        taken += rng.random(len(left)) < chance if group == 1 else rng.binomial(np.minimum(group, waiting - seated).astype(int), chance)
        seated += group
        if not (more := waiting > seated).all():
            tables.flat[left[~more]] = taken[~more]
            left, waiting, base, strength, taken = (a[more] for a in (left, waiting, base, strength, taken))
    return tables


def discount_of(counts: np.ndarray) -> float:
    """The discount that the numbers of dishes with one and with two customers suggest."""
    once, twice = (counts == 1).sum(), (counts == 2).sum()
    return float(np.clip(once / max(once + 2 * twice, 1), 0.1, 0.9))


def predictive(counts: np.ndarray, seed: int = 1) -> np.ndarray:
    """Average predictive probability of each symbol (column) after each other (row)."""
    rng = np.random.default_rng(seed)
    n = counts.shape[1]
    discount = discount_of(counts)
    parent = np.full(n, 1 / n)
    tables, total = (counts > 0).astype(float), np.zeros_like(counts)
    customers = counts.sum(axis=1, keepdims=True)
    for sweep in range(BURN_IN + SAMPLES):
        elsewhere = STRENGTH + discount * (tables.sum(axis=1, keepdims=True) - tables)
        tables = seat(counts, np.broadcast_to(parent, counts.shape), elsewhere, discount, rng)
        sent = tables.sum(axis=0)  # each table is a customer of the parent
        above = seat(sent, np.full(n, 1 / n), np.full(n, STRENGTH), discount, rng)
        parent = (np.maximum(sent - discount * above, 0) + (STRENGTH + discount * above.sum()) / n) / (sent.sum() + STRENGTH)
        if sweep >= BURN_IN:
            back = (STRENGTH + discount * tables.sum(axis=1, keepdims=True)) * parent
            total += (np.maximum(counts - discount * tables, 0) + back) / (customers + STRENGTH)
    return total / SAMPLES


def rare_words(counts: np.ndarray, n_words: np.ndarray, seed: int = 2) -> np.ndarray:
    """Probability of a rare word by its count, given how many words have each; the first count is 0.

    The base is even over all rare words and one more, which stands for every unknown word.
    """
    rng = np.random.default_rng(seed)
    once, twice = n_words[counts == 1].sum(), n_words[counts == 2].sum()
    discount = float(np.clip(once / max(once + 2 * twice, 1), 0.1, 0.9))
    base, customers = 1 / (n_words[1:].sum() + 1), (counts * n_words).sum()
    tables, total = (counts > 0).astype(float), np.zeros(len(counts))
    for sweep in range(BURN_IN + SAMPLES):
        all_tables = (tables * n_words).sum()
        tables = np.mean([seat(counts.astype(float), np.full(len(counts), base), STRENGTH + discount * (all_tables - tables), discount, rng) for _ in range(20)], axis=0)
        if sweep >= BURN_IN:
            back = (STRENGTH + discount * (tables * n_words).sum()) * base
            total += (np.maximum(counts - discount * tables, 0) + back) / (customers + STRENGTH)
    return total / SAMPLES


def train(coded: DataFrame, counts: DataFrame) -> Model:
    """Fit on all blocks, with ``counts`` (word, count) of every word learned."""
    totals = counts.agg(F.sum("count").alias("tokens"), F.count("*").alias("words")).first()
    tokens = totals.tokens or 0
    frequent = counts.where((F.col("count") * SYMBOLS >= tokens) | (F.col("word") == 0)).select("word").collect()
    symbols = np.array(sorted({0, *[r.word for r in frequent]}), np.int64)
    # Rare words have less than one token in SYMBOLS; counts over 1000 are grouped by their first three digits.
    unit = F.pow(F.lit(10.0), F.greatest(F.floor(F.log10("count")) - 2, F.lit(0)))
    rare = counts.where(~F.col("word").isin(symbols.tolist())).groupBy((F.floor(F.col("count") / unit) * unit).cast("long").alias("count"))
    rare = sorted((r["count"], r.n) for r in rare.agg(F.count("*").alias("n")).collect())
    rare_counts, n_words = np.array([(0, 1), *rare], np.int64).T
    with np.errstate(divide="ignore"):
        transitions = np.log10(predictive(transition_counts(coded, symbols)))
        return Model(symbols, transitions, rare_counts, np.log10(rare_words(rare_counts, n_words)), tokens, totals.words)


def shares_of(coded: DataFrame, counts: DataFrame) -> Shares:
    tokens = coded.agg(F.sum(F.aggregate("lengths", F.lit(0).cast("long"), lambda a, n: a + n)).alias("n")).first().n or 0
    most = max(1, GROUP_TOKENS // 4)
    sizes = {0: 1} | {r.word: r["count"] for r in counts.where(F.col("count") > most).collect()}  # one word in ``most`` tokens at most
    frequent = np.array(sorted(sizes), np.int64)
    groups = -(-tokens // GROUP_TOKENS) or 1
    return Shares(groups, frequent, np.array([1, *[min(groups, -(-sizes[w] // most)) for w in frequent.tolist()]], np.uint64))


def pairs_of(words: np.ndarray, tokens: np.ndarray, shares: Shares) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """A block's distinct pairs of neighbours by group: both words' places, the group, and each token's pair."""
    cells, pair = np.unique(preceding(tokens).astype(np.int64) * len(words) + tokens, return_inverse=True)
    before, after = np.divmod(cells, len(words))
    hashes, parts = words.view(np.uint64), shares.parts[symbols_of(words, shares.frequent)]
    group = ((hashes[before] + hashes[after] % parts[before]) % np.uint64(shares.groups)).astype(np.int64)
    order = np.argsort(group, kind="stable")
    place = np.empty_like(order)
    place[order] = np.arange(len(order))
    return before[order], after[order], group[order], place[pair]


def starts_of(*keys: np.ndarray) -> np.ndarray:
    """Whether any of ``keys`` differs from the row before."""
    return np.logical_or.reduce([np.concatenate([[True], k[1:] != k[:-1]]) for k in keys])


def seat_pairs(context: np.ndarray, follower: np.ndarray, counts: np.ndarray, parts: np.ndarray, seed: int = 3) -> tuple[np.ndarray, np.ndarray]:
    """Seat every context's followers; rows of one pair are added up.

    Returns for each row the pair's customers less the discount of its tables, and the discount of all
    tables of the context. ``parts`` is how many groups share the context; the others' tables count as
    many as here. A follower's base probability is its share of the customers here.
    """
    rng = np.random.default_rng(seed)
    order = np.lexsort((follower, context))
    new_context = starts_of(context[order])
    new_pair = new_context | starts_of(follower[order])
    pair, first = np.cumsum(new_pair) - 1, order[new_pair]
    restaurant = (np.cumsum(new_context) - 1)[new_pair]
    customers = np.bincount(pair, counts[order])
    _, dish = np.unique(follower[first], return_inverse=True)
    base = (np.bincount(dish, customers) / max(customers.sum(), 1))[dish]
    discount = discount_of(customers)
    tables, mean = (customers > 0).astype(float), np.zeros(len(customers))
    several = np.flatnonzero(customers > 1)  # one customer takes one table
    for sweep in range(BURN_IN + SAMPLES):
        everywhere = np.bincount(restaurant, tables)[restaurant[several]] * parts[first[several]]
        tables[several] = seat(customers[several], base[several], STRENGTH + discount * (everywhere - tables[several]), discount, rng)
        if sweep >= BURN_IN:
            mean += tables / SAMPLES
    kept, given = np.empty(len(order)), np.empty(len(order))
    kept[order] = (customers - discount * mean)[pair]
    given[order] = (discount * np.bincount(restaurant, mean))[restaurant][pair]
    return kept, given


def seated_pairs(coded: DataFrame, shares: Shares) -> DataFrame:
    """Seat the followers of every word, and tell each block about its own pairs.

    A row for each block and group has ``kept`` for its pairs and ``given`` for their contexts, both in
    the order of ``pairs_of``. Rows without a block have what one group has ``given`` for a frequent ``word``.
    """

    def share_out(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                before, after, group, pair = pairs_of(row.words, np.frombuffer(zlib.decompress(row.tokens), np.int32), shares)
                learned = np.repeat(~np.array(row.held_out, bool), row.lengths)
                counts = np.bincount(pair[learned], minlength=len(before)).astype(np.int32)
                bounds = [*np.flatnonzero(starts_of(group)), len(group)]
                parts = []
                for part in map(slice, bounds, bounds[1:]):
                    first = np.flatnonzero(starts_of(before[part]))
                    sizes = np.diff(first, append=part.stop - part.start).astype(np.int32)
                    followers = row.words[after[part]].view(np.uint8).reshape(-1, 8)[:, :6]  # 48 bits tell those of one word apart
                    packed = row.words[before[part][first]].tobytes(), zlib.compress(sizes.tobytes(), 1), followers.tobytes(), zlib.compress(counts[part].tobytes(), 1)
                    parts.append((group[part.start], row.block, *packed))
                yield pd.DataFrame(parts, columns=["group", "block", "contexts", "sizes", "followers", "counts"])

    def seat_group(rows: pd.DataFrame) -> pd.DataFrame:
        contexts = [np.frombuffer(b, np.int64) for b in rows["contexts"]]
        sizes = [np.frombuffer(zlib.decompress(b), np.int32) for b in rows["sizes"]]
        counts = [np.frombuffer(zlib.decompress(b), np.int32) for b in rows["counts"]]
        followers = np.zeros((sum(map(len, counts)), 8), np.uint8)
        followers[:, :6] = np.frombuffer(b"".join(rows["followers"]), np.uint8).reshape(-1, 6)
        words, length = np.concatenate(contexts), np.concatenate(sizes)
        frequent = symbols_of(words, shares.frequent)
        kept, given = seat_pairs(np.repeat(words, length), followers.view(np.int64).ravel(), np.concatenate(counts), np.repeat(shares.parts[frequent].astype(float), length))
        given = given[np.cumsum(length) - length]
        pack = lambda values, like: [zlib.compress(v.astype(np.float32).tobytes(), 1) for v in np.split(values, np.cumsum([len(x) for x in like])[:-1])]
        out = pd.DataFrame({"block": rows["block"].to_numpy(), "group": rows["group"].to_numpy(), "kept": pack(kept, counts), "given": pack(given, contexts), "word": None, "total": None})
        of_word, at = np.unique(words[frequent > 0], return_index=True)
        totals = pd.DataFrame({"block": None, "group": None, "kept": None, "given": None, "word": of_word, "total": given[frequent > 0][at]})
        return pd.concat([out.astype(object), totals.astype(object)])

    schema = "group long, block string, contexts binary, sizes binary, followers binary, counts binary"
    pairs = coded.select("block", "words", "tokens", "lengths", "held_out").mapInPandas(share_out, schema)
    seated = pairs.groupBy("group").applyInPandas(seat_group, "block string, group long, kept binary, given binary, word long, total double")
    return staged(seated, "seated_pairs", arrow_rows=2)


def scored(docs: DataFrame) -> DataFrame:
    """Log10 probabilities of ``docs`` (doc_id, text) under a unigram baseline and the model.

    Both are learned from the rows that aren't held out (one fifth, by doc_id). A-Z are lower-cased,
    words end at ASCII white space, and each text's end is a token. A null text is empty. Returns a row
    for each of ``docs``: doc_id, held_out, n_tokens, n_known, train_tokens, base_score and score.
    """
    coded = staged(blocks(docs), "token_blocks", arrow_rows=4000)
    words = coded.select("block", F.posexplode(F.arrays_zip("words", "counts")).alias("place", "of"))
    counts = words.groupBy(F.col("of.words").alias("word")).agg(F.sum("of.counts").alias("count")).where("count > 0")
    counts = staged(counts, "word_counts")
    model, shares = train(coded, counts), shares_of(coded, counts)
    known = words.select("block", "place", F.col("of.words").alias("word")).join(counts, "word")
    known = known.groupBy("block").agg(F.collect_list("place").alias("places"), F.collect_list("count").alias("known"))
    known = staged(known, "known_words")
    seated = seated_pairs(coded, shares)
    totals = {r.word: r.total for r in seated.where("block IS NULL").groupBy("word").agg(F.sum("total").alias("total")).collect()}
    given_by_frequent = np.array([totals.get(w, 0.0) for w in shares.frequent.tolist()])
    seated = seated.where("block IS NOT NULL").groupBy("block").agg(F.sort_array(F.collect_list(F.struct("group", "kept", "given"))).alias("seated"))
    shared = docs.sparkSession.sparkContext.broadcast((model, shares, given_by_frequent))

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        model, shares, given_by_frequent = shared.value
        unpack = lambda parts, name: np.concatenate([np.frombuffer(zlib.decompress(p[name]), np.float32) for p in parts]).astype(float)
        n, v = model.tokens, model.words
        for batch in batches:
            for row in batch.itertuples():
                count = np.zeros(len(row.words), np.int64)
                if row.places is not None:
                    count[row.places] = row.known
                tokens = np.frombuffer(zlib.decompress(row.tokens), np.int32)
                symbol = symbols_of(row.words, model.symbols)
                base = np.log10((count + 0.5) / (n + 0.5 * (v + 1)))
                rare = np.where(symbol == 0, np.interp(count, model.rare_counts, model.rare), 0.0)
                before, after, group, pair = pairs_of(row.words, tokens, shares)
                given, frequent = np.zeros(len(row.words)), symbols_of(row.words, shares.frequent)
                given[before[starts_of(group, before)]] = unpack(row.seated, "given")
                given[frequent > 0] = given_by_frequent[frequent[frequent > 0] - 1]
                coarse = 10 ** (model.transitions[symbol[before], symbol[after]] + rare[after])
                chance = (unpack(row.seated, "kept") + (STRENGTH + given[before]) * coarse) / (STRENGTH + count[before])
                starts = np.cumsum(row.lengths) - row.lengths
                add = lambda values: np.add.reduceat(values, starts)
                yield pd.DataFrame(
                    {
                        "doc_id": pd.array([None if pd.isna(i) else int(i) for i in row.doc_ids], "Int64"),
                        "held_out": row.held_out,
                        "n_tokens": row.lengths,
                        "n_known": add((count > 0)[tokens].astype(np.int64)),
                        "train_tokens": n,
                        "base_score": add(base[tokens]),
                        "score": add(np.log10(chance)[pair]),
                    }
                )

    joined = coded.drop("counts").join(known, "block", "left").join(seated, "block")
    schema = "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    return staged(joined.mapInPandas(score, schema), "scores", arrow_rows=2)


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every row of ``documents``."""
    return scored(read_parquet(spark, data_dir, "documents"))
