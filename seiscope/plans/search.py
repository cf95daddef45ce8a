"""Search jobs over the stored events: ranked, faceted, fuzzy and partial search, match counts,
highlighting, and per-term statistics.

Ranking is BM25 (k1 = 1.2, b = 0.75) per field, with collection statistics over the whole
table and computed before any filter. A query's statistics are one global aggregation (a
partial count per task, one row back); matching and scoring are then row-local expressions, so
a search is one scan plus one small aggregation; a large table is never shuffled (a small one
is only spread over the cores first).
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seiscope.operators.buckets import date_histogram, histogram, top_terms
from seiscope.operators.fuzzy import expand_terms
from seiscope.operators.metrics import extended_stats
from seiscope.operators.rows import with_computed
from seiscope.operators.series import cumulative_sum
from seiscope.operators.text import (
    Analyzer,
    bm25,
    count_of,
    explode_term_counts,
    field_statistics,
    highlight,
    marked_count,
    ngrams,
    postings,
    term_statistics,
    words,
)
from seiscope.plans.common import load_index, load_stop_words
from seiscope.session import new_output_dir, spread_rows

MAX_TOTAL = 10_000


def _lit_array(values: Sequence[str]) -> Column:
    return F.array(*[F.lit(v) for v in values]) if values else F.array().cast("array<string>")


def analyze_queries(spark: SparkSession, analyzer: Analyzer, texts: Sequence[str], keep_stop_words: bool = False) -> dict[str, list[str]]:
    """The distinct words of each query text, in order, analysed by the same expression as the
    fields; all texts in one small job."""
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, text string")
    expr = words("text") if keep_stop_words else analyzer.tokens("text")
    out: dict[str, list[str]] = {}
    for r in rows.select("i", expr.alias("t")).collect():
        seen: list[str] = []
        for w in r.t or []:
            if w not in seen:
                seen.append(w)
        out[texts[r.i]] = seen
    return out


def analyze_query(spark: SparkSession, analyzer: Analyzer, text: str, keep_stop_words: bool = False) -> list[str]:
    """The distinct words of one query text."""
    return analyze_queries(spark, analyzer, [text], keep_stop_words)[text]


@dataclass
class FieldStats:
    """Collection statistics of one field for a set of terms."""

    n_docs: int
    avgdl: float
    df: dict[str, int]


def collect_stats(events: DataFrame, specs: dict[str, tuple[Column, Sequence[str]]]) -> dict[str, FieldStats]:
    """For each named term expression: N (events with a term), mean field length and the df of
    each given term. One aggregation over the whole table covers every field; its single
    result row comes back to the driver as the query's constants."""
    names = list(specs)
    projected = events.select(*[specs[n][0].alias(f"_t{i}") for i, n in enumerate(names)])
    aggs = []
    for i, n in enumerate(names):
        t = F.col(f"_t{i}")
        aggs += [F.count_if(F.size(t) > 0).alias(f"n{i}"), F.sum(F.when(F.size(t) > 0, F.size(t))).alias(f"total{i}")]
        aggs += [
            F.count_if(F.coalesce(F.array_contains(t, F.lit(term)), F.lit(False))).alias(f"df{i}_{j}")
            for j, term in enumerate(specs[n][1])
        ]
    # The term arrays are projected once below the aggregation and shared by its aggregates.
    row = projected.agg(*aggs).first()
    out = {}
    for i, n in enumerate(names):
        count = int(row[f"n{i}"] or 0)
        avgdl = float(row[f"total{i}"]) / count if count else 0.0
        out[n] = FieldStats(count, avgdl, {term: int(row[f"df{i}_{j}"]) for j, term in enumerate(specs[n][1])})
    return out


def collect_field_stats(events: DataFrame, terms_expr: Column, terms: Sequence[str]) -> FieldStats:
    """:func:`collect_stats` for a single term expression."""
    return collect_stats(events, {"field": (terms_expr, terms)})["field"]


def term_score(tokens: Column, term: str, df: int, stats: FieldStats) -> Column:
    """BM25 of ``term`` in this row's tokens (0 when absent)."""
    tf = count_of(tokens, term)
    s = bm25(tf.cast("double"), F.lit(float(df)), F.lit(float(stats.n_docs)), F.lit(stats.avgdl), F.size(tokens).cast("double"))
    return F.when(tf > 0, s).otherwise(F.lit(0.0))


def match_score(tokens: Column, terms: Sequence[str], stats: FieldStats) -> Column:
    """Sum of BM25 over the query terms (operator "or")."""
    parts = [term_score(tokens, t, stats.df[t], stats) for t in terms]
    return sum(parts[1:], parts[0]) if parts else F.lit(0.0)


def holds_any(tokens: Column, terms: Sequence[str]) -> Column:
    return F.coalesce(F.arrays_overlap(tokens, _lit_array(terms)), F.lit(False))


def _analyzer(spark: SparkSession, data_dir: str) -> Analyzer:
    return Analyzer.from_table(load_stop_words(spark, data_dir))


# --- analysis tables --------------------------------------------------------------------------


def analyze_text_of(events: DataFrame, analyzer: Analyzer) -> DataFrame:
    """Per event and non-null searchable field, the analysed tokens in text order."""
    events = spread_rows(events)
    forms = [F.struct(F.lit(f).alias("field"), F.col(f).alias("text")) for f in ("place", "title")]
    rows = events.select("id", F.explode(F.array(*forms)).alias("_f")).where(F.col("_f.text").isNotNull())
    return rows.select("id", F.col("_f.field").alias("field"), analyzer.tokens(F.col("_f.text")).alias("tokens"))


def analyze_text(spark: SparkSession, data_dir: str) -> DataFrame:
    return analyze_text_of(load_index(spark, data_dir), _analyzer(spark, data_dir))


def ngram_terms_of(events: DataFrame) -> DataFrame:
    """Per event, each distinct 3- or 4-gram of the words of place and how often it occurs."""
    events = spread_rows(events)
    grams = events.select("id", ngrams(words("place")).alias("_grams"))
    return explode_term_counts(grams, F.col("_grams"), ["id"]).select("id", F.col("term").alias("gram"), F.col("tf").alias("n"))


def ngram_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    return ngram_terms_of(load_index(spark, data_dir))


def build_postings_of(events: DataFrame, analyzer: Analyzer) -> DataFrame:
    return postings(events, analyzer)


def build_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the postings of the four searchable forms, store them sorted by field and term
    below the shared folder for reuse, and return them read back.

    The range partitioning includes the event id, so a term held by a large share of events is
    split over several files instead of one task, while the files stay in (field, term) order.
    """
    post = build_postings_of(load_index(spark, data_dir), _analyzer(spark, data_dir))
    path = new_output_dir(spark, "postings")
    post.repartitionByRange("field", "term", "id").sortWithinPartitions("field", "term", "id").write.parquet(path)
    return spark.read.parquet(path)


def term_statistics_of(events: DataFrame, analyzer: Analyzer) -> DataFrame:
    return term_statistics(postings(events, analyzer), field_statistics(events, analyzer))


def term_statistics_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return term_statistics_of(load_index(spark, data_dir), _analyzer(spark, data_dir))


# --- word matching ----------------------------------------------------------------------------


def match_bm25_of(events: DataFrame, analyzer: Analyzer, text: str = "Norvik Alaska", field: str = "place") -> DataFrame:
    """Every event whose field holds a query word, scored by summed BM25, with the number of
    distinct query words it holds."""
    events = spread_rows(events)
    spark = events.sparkSession
    terms = analyze_query(spark, analyzer, text)
    tok = analyzer.tokens(field)
    stats = collect_field_stats(events, tok, terms)
    base = with_computed(events.select("id", "place", "title"), {"_tok": tok})
    hits = base.where(holds_any(F.col("_tok"), terms))
    return hits.select(
        "id",
        match_score(F.col("_tok"), terms, stats).alias("score"),
        F.size(F.array_intersect(F.col("_tok"), _lit_array(terms))).cast("int").alias("n_terms"),
    )


def match_bm25(spark: SparkSession, data_dir: str) -> DataFrame:
    return match_bm25_of(load_index(spark, data_dir), _analyzer(spark, data_dir))


def highlight_matches_of(events: DataFrame, analyzer: Analyzer, text: str = "Norvik Alaska", field: str = "place") -> DataFrame:
    """Every event whose field holds a query word, with the matched words wrapped in <em>."""
    events = spread_rows(events)
    terms = analyze_query(events.sparkSession, analyzer, text)
    marked = _lit_array(terms)
    hits = events.where(holds_any(analyzer.tokens(field), terms))
    return hits.select(
        "id", highlight(field, marked).alias(f"{field}_highlight"), marked_count(field, marked).alias("n_marked")
    )


def highlight_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    return highlight_matches_of(load_index(spark, data_dir), _analyzer(spark, data_dir))


@dataclass
class BestFields:
    scored: DataFrame  # every matching event with per-field scores, score and best_field
    terms: list[str]


def best_fields_of(events: DataFrame, analyzer: Analyzer, text: str, boosts: dict[str, float]) -> BestFields:
    """``multi_match`` of type best_fields: the larger of the boosted per-field scores; the
    first field wins a tie."""
    events = spread_rows(events)
    spark = events.sparkSession
    terms = analyze_query(spark, analyzer, text)
    fields = list(boosts)
    toks = {f: analyzer.tokens(f) for f in fields}
    stats = collect_stats(events, {f: (toks[f], terms) for f in fields})
    base = with_computed(events, {f"_tok_{f}": toks[f] for f in fields})
    matched = F.lit(False)
    for f in fields:
        matched = matched | holds_any(F.col(f"_tok_{f}"), terms)
    scored = base.where(matched)
    for f in fields:
        scored = scored.withColumn(f"_s_{f}", F.lit(boosts[f]) * match_score(F.col(f"_tok_{f}"), terms, stats[f]))
        scored = scored.withColumn(f"_m_{f}", holds_any(F.col(f"_tok_{f}"), terms))
    best = F.greatest(*[F.col(f"_s_{f}") for f in fields]) if len(fields) > 1 else F.col(f"_s_{fields[0]}")
    scored = scored.withColumn("_match_score", best)
    choice = F.lit(fields[-1])
    for f in reversed(fields[:-1]):
        choice = F.when(F.col(f"_s_{f}") >= best, F.lit(f)).otherwise(choice)
    return BestFields(scored.withColumn("best_field", choice), terms)


def multi_match_best_fields_of(events: DataFrame, analyzer: Analyzer) -> DataFrame:
    bf = best_fields_of(events, analyzer, "California", {"place": 3.0, "title": 2.0})
    return bf.scored.select("id", F.col("_match_score").alias("score"), "best_field")


def multi_match_best_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    return multi_match_best_fields_of(load_index(spark, data_dir), _analyzer(spark, data_dir))


@dataclass
class SearchResult:
    """Hits (after the limit) and every match before it."""

    hits: DataFrame
    matches: DataFrame


def ranked_search_of(events: DataFrame, analyzer: Analyzer, size: int = 15) -> SearchResult:
    """"California" over place (x3) and title (x2), best field; magnitude >= 2.5 and type
    "earthquake"; +2 at magnitude >= 4.5 and +3 for a tsunami; top ``size`` by score,
    magnitude, id; matched words highlighted per field."""
    bf = best_fields_of(events, analyzer, "California", {"place": 3.0, "title": 2.0})
    bonus = F.when(F.col("magnitude") >= 4.5, F.lit(2.0)).otherwise(F.lit(0.0)) + F.when(
        F.col("tsunami") == 1, F.lit(3.0)
    ).otherwise(F.lit(0.0))
    matches = bf.scored.where((F.col("magnitude") >= 2.5) & (F.col("type") == "earthquake")).withColumn(
        "score", F.col("_match_score") + bonus
    )
    top = matches.orderBy(F.col("score").desc(), F.col("magnitude").desc(), F.col("id").asc()).limit(size)
    marked = _lit_array(bf.terms)
    hits = top.select(
        "id", "score", "title", "magnitude", "place", "time", "depth", "tsunami",
        F.when(F.col("_m_place"), highlight("place", marked)).alias("place_highlight"),
        F.when(F.col("_m_title"), highlight("title", marked)).alias("title_highlight"),
    ).orderBy(F.col("score").desc(), F.col("magnitude").desc(), F.col("id").asc())
    return SearchResult(hits, matches.select("id"))


def ranked_search(spark: SparkSession, data_dir: str) -> DataFrame:
    return ranked_search_of(load_index(spark, data_dir), _analyzer(spark, data_dir)).hits


# --- faceted search ---------------------------------------------------------------------------


@dataclass
class FacetedResult:
    hits: DataFrame
    matches: DataFrame
    count: DataFrame
    stats: DataFrame
    places: DataFrame
    histogram: DataFrame


def word_matches(events: DataFrame, analyzer: Analyzer, text: str, field: str = "place") -> tuple[DataFrame, list[str]]:
    """Events whose field holds any analysed word of ``text`` (no scoring)."""
    events = spread_rows(events)
    terms = analyze_query(events.sparkSession, analyzer, text)
    return events.where(holds_any(analyzer.tokens(field), terms)), terms


def faceted_search_of(events: DataFrame, analyzer: Analyzer, text: str = "Alaska", min_magnitude: float = 2.0, size: int = 50) -> FacetedResult:
    """Events whose place holds the word, at ``min_magnitude`` and up: the ``size`` largest by
    magnitude (ties by id), unscored, highlighted; and facets over every match: the exact
    count, extended magnitude statistics, the ten leading places, and a 0.5 histogram."""
    found, terms = word_matches(events, analyzer, text)
    matches = found.where(F.col("magnitude") >= min_magnitude)
    top = matches.orderBy(F.col("magnitude").desc(), F.col("id").asc()).limit(size)
    hits = top.select(
        "id", F.lit(None).cast("double").alias("score"), "title", "magnitude", "place", "time", "depth",
        "latitude", "longitude", highlight("place", _lit_array(terms)).alias("place_highlight"),
    ).orderBy(F.col("magnitude").desc(), F.col("id").asc())
    return FacetedResult(
        hits=hits,
        matches=matches,
        count=matches.agg(F.count(F.lit(1)).alias("n_matches")),
        stats=matches.agg(*extended_stats("magnitude")),
        places=top_terms(matches, "place", 10).select("place", "rank", "n_events", "n_other"),
        histogram=histogram(matches, "magnitude", 0.5),
    )


def faceted_search(spark: SparkSession, data_dir: str) -> DataFrame:
    return faceted_search_of(load_index(spark, data_dir), _analyzer(spark, data_dir)).hits


def faceted_search_places(spark: SparkSession, data_dir: str) -> DataFrame:
    return faceted_search_of(load_index(spark, data_dir), _analyzer(spark, data_dir)).places


def faceted_search_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return faceted_search_of(load_index(spark, data_dir), _analyzer(spark, data_dir)).histogram


def match_weekly_counts_of(events: DataFrame, analyzer: Analyzer, text: str = "Alaska") -> DataFrame:
    """Weekly counts of the events whose place holds the word, every week from the first to the
    last match week, with the mean magnitude and the running count."""
    found, _ = word_matches(events, analyzer, text)
    weeks = date_histogram(found, "time", "week", [F.count(F.lit(1)).alias("n"), F.avg("magnitude").alias("mag_avg")], "week")
    weeks = weeks.select("week", F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n_matches"), "mag_avg")
    return weeks.withColumn("cumulative_matches", cumulative_sum("n_matches", "week").cast("bigint")).orderBy("week")


def match_weekly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return match_weekly_counts_of(load_index(spark, data_dir), _analyzer(spark, data_dir))


def count_matches_of(events: DataFrame, analyzer: Analyzer, text: str = "alaska", field: str = "place", cap: int = MAX_TOTAL) -> DataFrame:
    """Exact number of matches and the best BM25 score, plus the total capped at ``cap`` with
    its relation ("eq" or "gte")."""
    events = spread_rows(events)
    terms = analyze_query(events.sparkSession, analyzer, text)
    tok = analyzer.tokens(field)
    stats = collect_field_stats(events, tok, terms)
    hits = with_computed(events.select(field), {"_tok": tok}).where(holds_any(F.col("_tok"), terms))
    agg = hits.agg(
        F.count(F.lit(1)).alias("n_matches"), F.max(match_score(F.col("_tok"), terms, stats)).alias("max_score")
    )
    return agg.select(
        F.col("n_matches").cast("bigint"),
        "max_score",
        F.least(F.col("n_matches"), F.lit(cap)).cast("bigint").alias("total_capped"),
        F.when(F.col("n_matches") <= cap, F.lit("eq")).otherwise(F.lit("gte")).alias("relation"),
    )


def count_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    return count_matches_of(load_index(spark, data_dir), _analyzer(spark, data_dir))


# --- fuzzy search -----------------------------------------------------------------------------


def vocabulary(events: DataFrame, analyzer: Analyzer, fields: Sequence[str] = ("place", "title")) -> DataFrame:
    """``(field, term, df)``: the distinct analysed words of each field and the events holding
    each. A grouped count with a partial phase, so frequent words cost one counter per task."""
    events = spread_rows(events)
    forms = [F.struct(F.lit(f).alias("field"), F.array_distinct(analyzer.tokens(f)).alias("t")) for f in fields]
    rows = events.select(F.explode(F.array(*forms)).alias("_f")).select(
        F.col("_f.field").alias("field"), F.explode(F.col("_f.t")).alias("term")
    )
    return rows.groupBy("field", "term").agg(F.count(F.lit(1)).cast("bigint").alias("df"))


# The fuzzy clauses: field, query text, boost.
FUZZY_CLAUSES = [
    ("place", "california", 2.0),
    ("place", "alaska", 1.5),
    ("place", "oklahoma", 1.0),
    ("title", "seismic earthquake", 1.2),
]


def fuzzy_term_expansion_of(events: DataFrame, analyzer: Analyzer, clauses=FUZZY_CLAUSES) -> DataFrame:
    """Expansions of every clause word to its field's vocabulary."""
    spark = events.sparkSession
    analysed = analyze_queries(spark, analyzer, [text for _, text, _ in clauses])
    rows = []
    for field, text, _ in clauses:
        for w in analysed[text]:
            rows.append((field, w))
    queries = spark.createDataFrame(rows, "field string, query_word string")
    return expand_terms(queries, vocabulary(events, analyzer), ["field"]).select(
        "query_word", "field", "term", "distance", "weight", "df", "df_blended"
    )


def fuzzy_term_expansion(spark: SparkSession, data_dir: str) -> DataFrame:
    return fuzzy_term_expansion_of(load_index(spark, data_dir), _analyzer(spark, data_dir))


def fuzzy_search_of(events: DataFrame, analyzer: Analyzer, clauses=FUZZY_CLAUSES, min_magnitude: float = 1.5, size: int = 20) -> SearchResult:
    """Clauses of fuzzy words, each scoring boost * sum(weight * BM25) over its expansions
    (with the blended df); events at ``min_magnitude`` and up matching any clause; the sum
    rescored by sqrt(1.2 * magnitude); top ``size`` with the matched words highlighted."""
    events = spread_rows(events)
    spark = events.sparkSession
    # At most 50 expansions per clause word: a bounded list, read into the plan as constants.
    exp = fuzzy_term_expansion_of(events, analyzer, clauses).collect()
    by_word: dict[tuple[str, str], list] = {}
    for r in exp:
        by_word.setdefault((r.field, r.query_word), []).append(r)
    fields = sorted({c[0] for c in clauses})
    toks = {f: analyzer.tokens(f) for f in fields}
    stats = collect_stats(events, {f: (toks[f], []) for f in fields})
    analysed = analyze_queries(spark, analyzer, [text for _, text, _ in clauses])
    base = with_computed(events, {f"_tok_{f}": toks[f] for f in fields})
    total = F.lit(0.0)
    marked = {f: set() for f in fields}
    for field, text, boost in clauses:
        tok = F.col(f"_tok_{field}")
        for w in analysed[text]:
            for r in by_word.get((field, w), []):
                marked[field].add(r.term)
                total = total + F.lit(boost * r.weight) * term_score(tok, r.term, r.df_blended, stats[field])
    matched = F.lit(False)
    for f in fields:
        base = base.withColumn(f"_m_{f}", holds_any(F.col(f"_tok_{f}"), sorted(marked[f])))
        matched = matched | F.col(f"_m_{f}")
    matches = base.where(matched & (F.col("magnitude") >= min_magnitude)).withColumn(
        "score", total * F.sqrt(F.lit(1.2) * F.col("magnitude"))
    )
    top = matches.orderBy(F.col("score").desc(), F.col("id").asc()).limit(size)
    hl = {
        f: F.when(F.col(f"_m_{f}"), highlight(f, _lit_array(sorted(marked[f])))) if f in marked else F.lit(None).cast("string")
        for f in ("place", "title")
    }
    hits = top.select(
        "id", "score", "title", "magnitude", "place", "time", "depth", "mag_type",
        hl["place"].alias("place_highlight"), hl["title"].alias("title_highlight"),
    ).orderBy(F.col("score").desc(), F.col("id").asc())
    return SearchResult(hits, matches.select("id"))


def fuzzy_search(spark: SparkSession, data_dir: str) -> DataFrame:
    return fuzzy_search_of(load_index(spark, data_dir), _analyzer(spark, data_dir)).hits


# --- partial (n-gram) search ------------------------------------------------------------------


def partial_match_of(events: DataFrame, text: str = "Alas", field: str = "place") -> DataFrame:
    """Events whose field shares a 3- or 4-gram with the query words; ``n_grams`` counts the
    distinct query grams present, ``score`` sums BM25 of those grams over the n-gram form of
    the field, so it grows with the matched grams and with their rarity."""
    events = spread_rows(events)
    spark = events.sparkSession
    q = spark.range(1).select(F.array_distinct(ngrams(words(F.lit(text)))).alias("g")).first().g or []
    grams = ngrams(words(field))
    stats = collect_field_stats(events, grams, q)
    base = with_computed(events.select("id", field), {"_g": grams})
    hits = base.where(holds_any(F.col("_g"), q))
    return hits.select(
        "id",
        F.size(F.array_intersect(F.array_distinct(F.col("_g")), _lit_array(q))).cast("int").alias("n_grams"),
        match_score(F.col("_g"), q, stats).alias("score"),
    )


def partial_match(spark: SparkSession, data_dir: str) -> DataFrame:
    return partial_match_of(load_index(spark, data_dir))
