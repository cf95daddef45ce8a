"""Saved searches run as one batch: every request's matches counted, and its top hits scored.

Requests are turned into a table of (request, field, term, weight) rows, one per analysed query
word, fuzzy expansion or n-gram. Events are packed into blocks, which list for each requested term the
events holding it. Every request is then evaluated on a whole block at a time with arrays, and only its count
or its best events leave the block, so matches are never written out as (request, event) rows.
"""

from __future__ import annotations

import math
import sys
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seiscope.llm.common import staged
from seiscope.operators.fuzzy import expand_terms
from seiscope.operators.text import PIECE_PATTERN, Analyzer, idf, ngrams, term_weight, words
from seiscope.plans.common import load_index, load_saved_searches, load_stop_words
from seiscope.plans.search import vocabulary
from seiscope.session import spread_rows

for _name in (__name__, term_weight.__module__):  # executors need not have this package
    cloudpickle.register_pickle_by_value(sys.modules[_name])

SEARCH_FIELDS = ("place", "title")
# Weights of the fields for requests on both; the better field counts.
FIELD_BOOSTS = {"place": 3.0, "title": 2.0}
# Events of a block and requests of a part: a pair of them is in a task's memory at a time.
BLOCK_EVENTS = 30_000
PART_REQUESTS = 5_000


def search_terms(searches: DataFrame, events: DataFrame, analyzer: Analyzer) -> DataFrame:
    """``(search_id, field, term, weight, df_override)``: what each request looks for.

    exact: the analysed query words on the named field(s); fuzzy: their expansions within the
    automatic distance (at most 50 per word, nearest first) with weight and blended df; partial:
    the 3- and 4-grams of every query word (stop words kept) on the n-gram form of the field(s).
    """
    fields = F.when(F.col("field") == "both", F.array(*[F.lit(f) for f in SEARCH_FIELDS])).otherwise(F.array(F.col("field")))
    s = searches.select("search_id", "mode", fields.alias("_fields"), "query_text")
    s = s.select("search_id", "mode", "query_text", F.explode("_fields").alias("field"))

    worded = s.where(F.col("mode").isin("exact", "fuzzy")).select(
        "search_id", "mode", "field", F.explode(F.array_distinct(analyzer.tokens("query_text"))).alias("query_word")
    )
    exact = worded.where(F.col("mode") == "exact").select(
        "search_id", "field", F.col("query_word").alias("term"), F.lit(1.0).alias("weight"),
        F.lit(None).cast("bigint").alias("df_override"),
    )
    fuzzy_words = worded.where(F.col("mode") == "fuzzy")
    exp = expand_terms(fuzzy_words.select("field", "query_word"), vocabulary(events, analyzer, SEARCH_FIELDS), ["field"])
    fuzzy = fuzzy_words.join(exp, ["field", "query_word"]).select(
        "search_id", "field", "term", "weight", F.col("df_blended").alias("df_override")
    )
    partial = s.where(F.col("mode") == "partial").select(
        "search_id",
        F.concat(F.col("field"), F.lit(".ngram")).alias("field"),
        F.explode(F.array_distinct(ngrams(words("query_text")))).alias("term"),
        F.lit(1.0).alias("weight"),
        F.lit(None).cast("bigint").alias("df_override"),
    )
    return exact.unionByName(fuzzy).unionByName(partial)


def materialized_terms(searches: DataFrame, events: DataFrame, analyzer: Analyzer) -> DataFrame:
    """The request-term table, computed once: it feeds several joins, and rebuilding it would
    rerun the vocabulary scan and the fuzzy expansion. ``checkpoint`` writes it to the shared
    checkpoint folder, which also cuts its lineage."""
    return search_terms(searches, events, analyzer).checkpoint(eager=True)


def numbered_events(events: DataFrame) -> DataFrame:
    """The events stored in the order of their ids, with ``event_no`` rising in that order."""
    n = math.ceil(events.count() / BLOCK_EVENTS)
    dealt = events.select("id", "magnitude", *SEARCH_FIELDS).repartitionByRange(max(n, 1), "id").sortWithinPartitions("id")
    return staged(dealt.withColumn("event_no", F.monotonically_increasing_id()), "numbered_events")


def event_blocks(numbered: DataFrame, analyzer: Analyzer, wanted: dict[str, pa.Array]) -> DataFrame:
    """A row for up to ``BLOCK_EVENTS`` events, which lists the events holding each of the ``wanted`` terms of a form.

    Rows are packed where they are read, so a term and an event never meet as a row and nothing is shuffled.
    Terms that nobody asks for are most of a text's, above all its n-grams, and only count towards its length.
    ``place_steps`` leads to the places of the events holding the first term, then of those holding the next, ``sizes``
    of each; ``tfs`` has the term's occurrences there. ``lengths`` has the terms of each event for the first form, then
    the next. Steps are differences to the value before: they are mostly small and alike, and take little disk.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.take(np.argsort(batch["event_no"].to_numpy()))
            n = batch.num_rows
            terms, sizes, places, tfs, lengths = [], [], [], [], []
            for i, (form, asked) in enumerate(wanted.items()):
                own = batch[f"form{i}"].value_lengths().to_numpy()
                found = pc.index_in(batch[f"form{i}"].flatten(), value_set=asked)
                event = np.repeat(np.arange(n), own)[found.is_valid().to_numpy(zero_copy_only=False)]
                held, tf = np.unique(found.drop_null().to_numpy().astype(np.int64) * n + event, return_counts=True)
                present, size = np.unique(held // n, return_counts=True)
                terms += [f"{form} {term}" for term in asked.take(pa.array(present)).to_pylist()]
                sizes.append(size)
                places.append(held % n)
                tfs.append(tf)
                lengths.append(own)
            sizes, places, tfs, lengths = (np.concatenate(x or [[]]).astype(np.int32) for x in (sizes, places, tfs, lengths))
            event_steps = np.diff(batch["event_no"].to_numpy(), prepend=0)
            columns = [event_steps, batch["magnitude"].to_numpy(), terms, sizes, np.diff(places, prepend=np.int32(0)), tfs, lengths]
            yield pa.RecordBatch.from_arrays([pa.array([c], t) for c, t in zip(columns, types)], names)

    names = ["event_steps", "magnitudes", "terms", "sizes", "place_steps", "tfs", "lengths"]
    types = [pa.list_(t) for t in (pa.int64(), pa.float64(), pa.string(), *[pa.int32()] * 4)]
    schema = "event_steps array<long>, magnitudes array<double>, terms array<string>, " + ", ".join(f"{c} array<int>" for c in names[3:])
    none = F.array().cast("array<string>")
    rows = spread_rows(numbered).select(
        "event_no", F.coalesce("magnitude", F.lit(float("nan"))).alias("magnitude"), *[F.coalesce(words(f), none).alias(f) for f in SEARCH_FIELDS]
    )
    terms = {f: analyzer.remove_stop_words(F.col(f)) for f in SEARCH_FIELDS} | {f"{f}.ngram": ngrams(F.col(f)) for f in SEARCH_FIELDS}
    rows = rows.select("event_no", "magnitude", *[terms[form].alias(f"form{i}") for i, form in enumerate(wanted)])
    return staged(rows.mapInArrow(pack, schema), "event_blocks", arrow_rows=BLOCK_EVENTS, file_rows=1)


def _form_statistics(blocks: DataFrame, forms: list[str]) -> dict[str, tuple[int, float]]:
    """For each form, the events with at least one term and their mean number of terms."""
    totals = []
    for i in range(len(forms)):
        n = F.size("event_steps")
        own = F.slice("lengths", n * i + 1, n)
        totals += [F.sum(F.size(F.filter(own, lambda x: x > 0))), F.sum(F.aggregate(own, F.lit(0).cast("long"), lambda a, x: a + x))]
    found = [x or 0 for x in blocks.agg(F.lit(0), *totals).first()[1:]]
    return {form: (n, total / max(n, 1)) for form, n, total in zip(forms, found[::2], found[1::2])}


def _term_key() -> Column:
    return F.concat_ws(" ", "field", "term")  # neither has a space


def _distinct_requests(searches: DataFrame, terms: DataFrame) -> tuple[DataFrame, DataFrame]:
    """What is asked, packed, and who asks it: searches with equal terms (with ``factor``) and bounds are one request.

    The first has a row for each few thousand requests; the second has search_id, own_top_k and request.
    """
    wanted = terms.groupBy("search_id").agg(F.sort_array(F.collect_list(F.struct(_term_key().alias("term"), "factor"))).alias("wanted"))
    settings = searches.select("search_id", "top_k", F.coalesce("min_magnitude", F.lit(float("nan"))).alias("bound"))
    asked = staged(settings.join(wanted, "search_id"), "asked")
    distinct = asked.groupBy("wanted", "bound").agg(F.min("search_id").alias("request"), F.max("top_k").alias("top_k"))
    distinct = staged(distinct, "requests")
    who = asked.withColumnRenamed("top_k", "own_top_k").join(distinct, ["wanted", "bound"]).select("search_id", "own_top_k", "request")
    part = F.pmod(F.xxhash64("request"), F.lit(math.ceil(max(distinct.count(), 1) / PART_REQUESTS)))
    packed = distinct.groupBy(part.alias("part")).agg(
        *[F.collect_list(c).alias(f"{c}s") for c in ("request", "top_k", "bound")], F.collect_list(F.size("wanted")).alias("n_wanted"),
        F.flatten(F.collect_list("wanted.term")).alias("wanted"), F.flatten(F.collect_list("wanted.factor")).alias("factors"),
    )
    return staged(packed, "request_parts"), who


def _matches(row, means: dict[str, float]) -> Iterator[tuple[int, int, np.ndarray]]:
    """For each request of ``row``: its id, top_k and the scores of a block's events, 0 where it doesn't match.

    ``means`` has the mean number of terms of each form.
    """
    ends, places, magnitudes = np.cumsum(row.sizes), np.cumsum(row.place_steps), row.magnitudes
    found = {t: slice(e - n, e) for t, e, n in zip(row.terms, ends, row.sizes)}
    lengths = dict(zip(means, row.lengths.reshape(len(means), -1)))
    values: dict[str, np.ndarray] = {}
    # Terms that many of the events hold are added faster as whole columns.
    columns: dict[str, np.ndarray] = {}
    for term in set(row.wanted) & found.keys():
        own, form = found[term], term.split(" ", 1)[0]
        values[term] = term_weight(row.tfs[own].astype(float), means[form], lengths[form][places[own]])
        if (own.stop - own.start) * 8 > len(magnitudes):
            columns[term] = np.zeros(len(magnitudes))
            columns[term][places[own]] = values[term]
    stop = 0
    for request, top_k, bound, n in zip(row.requests, row.top_ks, row.bounds, row.n_wanted):
        start, stop = stop, stop + n
        fields: dict[str, np.ndarray] = {}
        for term, factor in zip(row.wanted[start:stop], row.factors[start:stop]):
            if (own := found.get(term)) is not None:
                field = term.split(" ", 1)[0]
                if field not in fields:
                    fields[field] = np.zeros(len(magnitudes))
                if term in columns:
                    fields[field] += factor * columns[term]
                else:
                    fields[field][places[own]] += factor * values[term]
        if fields:
            score = np.maximum.reduce(list(fields.values()))
            if bound == bound:
                score[~(magnitudes >= bound)] = 0
            yield request, top_k, score


def _count(rows: Iterator[pd.DataFrame], means: dict[str, float]) -> Iterator[pd.DataFrame]:
    """The matches of each request in all blocks seen here."""
    counts: Counter[int] = Counter()
    for batch in rows:
        for row in batch.itertuples():
            for request, _, score in _matches(row, means):
                counts[request] += np.count_nonzero(score)
    yield pd.DataFrame(list(counts.items()), columns=["request", "n"])


def _best(rows: Iterator[pd.DataFrame], means: dict[str, float]) -> Iterator[pd.DataFrame]:
    """The top_k events of each block for each request, without those that another block seen here rules out."""
    bars: dict[int, tuple[float, int]] = {}
    for batch in rows:
        for row in batch.itertuples():
            hits, event_nos = [], np.cumsum(row.event_steps)
            for request, top_k, score in _matches(row, means):
                places = np.flatnonzero(score)
                score = score[places].round(6)
                if len(places) > top_k > 0:
                    least = np.partition(score, -top_k)[-top_k]
                    above = score > least
                    above[np.flatnonzero(score == least)[: top_k - np.count_nonzero(above)]] = True
                    places, score = places[above], score[above]
                events = event_nos[places]
                bar = bars.get(request)
                if len(places) == top_k > 0:
                    least = score.min()
                    last = least, -int(events[score == least].max())
                    bars[request] = max(last, bar or last)
                if bar:
                    good = (score > bar[0]) | ((score == bar[0]) & (events <= -bar[1]))
                    events, score = events[good], score[good]
                hits.append((np.full(len(events), request), np.full(len(events), top_k), events, score))
            if hits:
                yield pd.DataFrame(dict(zip(("request", "top_k", "event_no", "score"), map(np.concatenate, zip(*hits)))))


def _over_blocks(blocks: DataFrame, requests: DataFrame, statistics: dict[str, tuple[int, float]], work, schema: str, job: str) -> DataFrame:
    """Every part of the requests meets every block of events, one such pair at a time in a task's memory.

    There are no more tasks than cores, since each has results of its own for every request.
    """
    means = {form: mean for form, (_, mean) in statistics.items()}
    blocks = blocks.coalesce(blocks.sparkSession.sparkContext.defaultParallelism)
    return staged(blocks.crossJoin(F.broadcast(requests)).mapInPandas(lambda rows: work(rows, means), schema), job, arrow_rows=1)


def _wanted_terms(terms: DataFrame) -> dict[str, pa.Array]:
    """The distinct terms of each form that requests use; like the requests themselves, every task needs them."""
    found = terms.select("field", "term").distinct().toPandas()
    return {form: pa.array(own, pa.string()) for form, own in found.groupby("field")["term"]}


def saved_search_match_counts_of(searches: DataFrame, events: DataFrame, analyzer: Analyzer) -> DataFrame:
    """Per saved search, the stored events it matches under its mode, fields and magnitude bound.

    Requests and events aren't paired as rows: each block of events is one row, in which a request's matches are
    marked and counted.
    """
    terms = materialized_terms(searches, events, analyzer)
    asked = _wanted_terms(terms)
    blocks = event_blocks(numbered_events(events), analyzer, asked)
    wanted = terms.select("search_id", "field", "term").distinct()
    requests, who = _distinct_requests(searches, wanted.withColumn("factor", F.lit(1.0)))
    counts = _over_blocks(blocks, requests, _form_statistics(blocks, list(asked)), _count, "request long, n long", "match_counts")
    counts = who.join(counts.groupBy("request").agg(F.sum("n").alias("n_matches")), "request").drop("request", "own_top_k")
    return searches.select("search_id").join(counts, "search_id", "left").select(
        "search_id", F.coalesce(F.col("n_matches"), F.lit(0)).cast("bigint").alias("n_matches")
    )


def saved_search_match_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    analyzer = Analyzer.from_table(load_stop_words(spark, data_dir))
    return saved_search_match_counts_of(load_saved_searches(spark, data_dir), load_index(spark, data_dir), analyzer)


def ranked_hits(searches: DataFrame, numbered: DataFrame, analyzer: Analyzer, terms: DataFrame) -> DataFrame:
    """Per saved search, its ``top_k`` events (event_no) with ``rank`` and ``score``.

    A field scores BM25 summed over the request's terms, fuzzy terms weighted and with the largest
    document frequency among the expansions of their word. A request on both fields takes the
    better of the weighted field scores. Scores are rounded to six decimals; ties go by id.
    """
    wanted = _wanted_terms(terms)
    blocks = event_blocks(numbered, analyzer, wanted)
    statistics = _form_statistics(blocks, list(wanted))
    held = blocks.select(F.explode(F.arrays_zip("terms", "sizes")).alias("of"))
    dfs = held.groupBy(F.col("of.terms").alias("key")).agg(F.sum("of.sizes").alias("df"))
    n_docs = F.lit(None)
    for form, (n, _) in statistics.items():
        n_docs = F.when(F.col("field") == form, F.lit(n)).otherwise(n_docs)
    boost = F.lit(1.0)
    for name, weight in FIELD_BOOSTS.items():
        boost = F.when(F.col("both") & F.col("field").startswith(name), F.lit(weight)).otherwise(boost)
    rarity = idf(F.coalesce("df_override", "df").cast("double"), n_docs.cast("double"))
    both = searches.select("search_id", (F.col("field") == "both").alias("both"))
    scored = terms.withColumn("key", _term_key()).join(dfs, "key").join(both, "search_id")
    requests, who = _distinct_requests(searches, scored.withColumn("factor", boost * F.col("weight") * rarity))
    hits = _over_blocks(blocks, requests, statistics, _best, "request long, top_k int, event_no long, score double", "block_hits")
    w = Window.partitionBy("request").orderBy(F.col("score").desc(), F.col("event_no").asc())
    ranked = hits.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= F.col("top_k"))
    ranked = ranked.join(who, "request").where(F.col("rank") <= F.col("own_top_k"))
    return ranked.select("search_id", "event_no", "rank", "score")


def batch_saved_searches_of(searches: DataFrame, events: DataFrame, analyzer: Analyzer) -> DataFrame:
    """The ranked hits of every saved search with the event's fields, matched words marked (for
    partial requests, words holding a matched gram)."""
    terms = materialized_terms(searches, events, analyzer)
    numbered = numbered_events(events)
    hits = ranked_hits(searches, numbered, analyzer, terms).join(numbered.select("event_no", "id"), "event_no")
    hits = hits.join(events.select("id", "place", "title", "magnitude", "time"), "id")

    def terms_of(form: str) -> Column:
        return F.collect_set(F.when(F.col("field") == form, F.col("term")))

    forms = {f"_{f}_words": f for f in SEARCH_FIELDS} | {f"_{f}_grams": f"{f}.ngram" for f in SEARCH_FIELDS}
    wanted = terms.groupBy("search_id").agg(*[terms_of(form).alias(name) for name, form in forms.items()])
    return hits.join(wanted, "search_id").select(
        "search_id", "rank", "id", "score", "magnitude", "time", "place", "title",
        *[_mark(f, f"_{f}_words", f"_{f}_grams").alias(f"{f}_highlight") for f in SEARCH_FIELDS],
    )


def _mark(text: str, wanted_words: str, wanted_grams: str):
    """Wrap each word equal to a wanted term or holding a wanted gram; null if there is none."""
    pieces = F.regexp_extract_all(F.col(text), F.lit(PIECE_PATTERN), 1)
    ws, gs = F.col(wanted_words), F.col(wanted_grams)

    def is_hit(p):
        lp = F.lower(p)
        return F.array_contains(ws, lp) | F.exists(gs, lambda g: F.instr(lp, g) > 0)

    wrapped = F.transform(pieces, lambda p: F.when(is_hit(p), F.concat(F.lit("<em>"), p, F.lit("</em>"))).otherwise(p))
    return F.when(F.exists(pieces, is_hit), F.array_join(wrapped, ""))


def batch_saved_searches(spark: SparkSession, data_dir: str) -> DataFrame:
    analyzer = Analyzer.from_table(load_stop_words(spark, data_dir))
    return batch_saved_searches_of(load_saved_searches(spark, data_dir), load_index(spark, data_dir), analyzer)


def batch_saved_searches_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank and score of every hit, without the event's own fields."""
    analyzer = Analyzer.from_table(load_stop_words(spark, data_dir))
    searches, events = load_saved_searches(spark, data_dir), load_index(spark, data_dir)
    terms = materialized_terms(searches, events, analyzer)
    numbered = numbered_events(events)
    hits = ranked_hits(searches, numbered, analyzer, terms).join(numbered.select("event_no", "id"), "event_no")
    return hits.select("search_id", "rank", "id", "score")
