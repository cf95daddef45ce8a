"""Search operators against brute-force Python versions on small hand-made tables."""

import itertools
import math
from collections import Counter

import pytest
import regex

from seiscope.operators.fuzzy import osa_distance_py, osa_within_py
from seiscope.operators.text import WORD_PATTERN, Analyzer
from seiscope.plans import batch_search, search

STOP = ["of", "the", "and", "m", "de"]

# Made-up events for the tests: odd places include nulls, empty text, accents, no-break
# spaces, misspellings and repeated words.
EVENTS = [
    ("e1", 3.0, "10 km N of Norvik, Alaska", "M 3.0 - 10 km N of Norvik, Alaska", 0),
    ("e2", 4.6, "Norvik Norvik, Alaska", "M 4.6 - Norvik Norvik, Alaska Earthquake", 1),
    ("e3", 2.0, "5 km W of Adak, Alsaka", "M 2.0 - 5 km W of Adak, Alsaka", 0),
    ("e4", None, None, "M ? - unknown", 0),
    ("e5", 1.2, "", "", 0),
    ("e6", 5.5, "off the coast of Northern California", "M 5.5 - off the coast of Northern California", 0),
    ("e7", 2.7, "3 km SSE of Ferrowood, Califrnia", "M 2.7 - 3 km SSE of Ferrowood, Califrnia", 0),
    ("e8", 6.1, "Mürzhaven Ridge, ALASKA", "M 6.1 - Mürzhaven Ridge, ALASKA seismic", 0),
    ("e9", 2.9, "l'Île de Ríoseco 7.4", "M 2.9 - l'Île de Ríoseco 7.4", 0),
    ("e10", 3.3, "Oklahoma City, Oklahoma", "M 3.3 - Oklahoma City, Oklahoma", 0),
]
SCHEMA = "id string, magnitude double, place string, title string, tsunami int"


def py_words(text):
    if text is None:
        return None
    return [w for w in regex.findall(WORD_PATTERN, text.lower())]


def py_tokens(text):
    ws = py_words(text)
    return None if ws is None else [w for w in ws if w not in STOP]


def py_bm25(tf, df, n, avgdl, dl):
    idf = math.log(1 + (n - df + 0.5) / (df + 0.5))
    return idf * tf * 2.2 / (tf + 1.2 * (0.25 + 0.75 * dl / avgdl))


def field_stats(field_idx):
    toks = {e[0]: py_tokens(e[field_idx]) for e in EVENTS}
    docs = {k: v for k, v in toks.items() if v}
    n = len(docs)
    avgdl = sum(len(v) for v in docs.values()) / n
    return toks, n, avgdl


@pytest.fixture(scope="module")
def events(spark):
    from pyspark.sql import functions as F

    return spark.createDataFrame(EVENTS, SCHEMA).select(
        "*",
        F.lit("2025-06-02T10:00:00Z").cast("timestamp").alias("time"),
        F.lit(10.0).alias("depth"),
        F.lit(60.0).alias("latitude"),
        F.lit(-150.0).alias("longitude"),
        F.lit("earthquake").alias("type"),
        F.lit("ml").alias("mag_type"),
    )


@pytest.fixture(scope="module")
def analyzer():
    return Analyzer(STOP)


def test_analyzer_matches_regex_tokenizer(spark, events, analyzer):
    got = {r.id: r.t for r in events.select("id", analyzer.tokens("place").alias("t")).collect()}
    assert got == {e[0]: py_tokens(e[2]) for e in EVENTS}
    ex = spark.createDataFrame([("M 7.4 - 2025 Drake Passage Earthquake",)], "t string")
    assert ex.select(analyzer.tokens("t")).first()[0] == ["7.4", "2025", "drake", "passage", "earthquake"]


def test_match_bm25_brute_force(events, analyzer):
    got = {r.id: (round(r.score, 9), r.n_terms) for r in search.match_bm25_of(events, analyzer, "Norvik Alaska").collect()}
    toks, n, avgdl = field_stats(2)
    q = ["norvik", "alaska"]
    df = {t: sum(1 for v in toks.values() if v and t in v) for t in q}
    want = {}
    for k, v in toks.items():
        if v and any(t in v for t in q):
            c = Counter(v)
            s = sum(py_bm25(c[t], df[t], n, avgdl, len(v)) for t in q if c[t])
            want[k] = (round(s, 9), sum(1 for t in q if c[t]))
    assert got == want


def test_highlight_keeps_case_and_text(events, analyzer):
    got = {r.id: (r.place_highlight, r.n_marked) for r in search.highlight_matches_of(events, analyzer).collect()}
    assert got["e1"] == ("10 km N of <em>Norvik</em>, <em>Alaska</em>", 2)
    assert got["e2"] == ("<em>Norvik</em> <em>Norvik</em>, <em>Alaska</em>", 3)
    assert got["e8"] == ("Mürzhaven Ridge, <em>ALASKA</em>", 1)
    assert "e3" not in got


def test_multi_match_takes_better_field(events, analyzer):
    got = {r.id: (round(r.score, 9), r.best_field) for r in search.multi_match_best_fields_of(events, analyzer).collect()}
    ptoks, pn, pavg = field_stats(2)
    ttoks, tn, tavg = field_stats(3)
    pdf = sum(1 for v in ptoks.values() if v and "california" in v)
    tdf = sum(1 for v in ttoks.values() if v and "california" in v)
    want = {}
    for e in EVENTS:
        p, t = ptoks[e[0]] or [], ttoks[e[0]] or []
        sp = 3 * py_bm25(p.count("california"), pdf, pn, pavg, len(p)) if "california" in p else 0.0
        st = 2 * py_bm25(t.count("california"), tdf, tn, tavg, len(t)) if "california" in t else 0.0
        if sp or st:
            want[e[0]] = (round(max(sp, st), 9), "place" if sp >= st else "title")
    assert got == want


def test_distance_up_to_a_limit():
    words = ["".join(w) for n in range(5) for w in itertools.product("ab", repeat=n)] + ["abcab", "bacab", "abcba", "acbab"]
    for a, b, most in itertools.product(words, words, range(3)):
        assert osa_within_py(a, b, most) == min(osa_distance_py(a, b), most + 1)
    # Comparing all places of these with each other would take hours.
    long = "felt reports " * 20_000
    assert osa_within_py("Alsaka" + long + "x", "Alaska" + long, 2) == 2
    assert osa_within_py("Norvik" + long, long + "Alaska", 2) == 3


def test_osa_distance():
    assert [osa_distance_py("alaska", t) for t in ["alaska", "alsaka", "alask", "nebraska"]] == [0, 1, 1, 4]
    assert osa_distance_py("ab", "ba") == 1


def test_fuzzy_expansion_brute_force(spark, events, analyzer):
    got = {
        (r.query_word, r.term): (r.distance, round(r.weight, 9), r.df, r.df_blended)
        for r in search.fuzzy_term_expansion_of(events, analyzer, [("place", "alaska california", 1.0)]).collect()
    }
    toks, _, _ = field_stats(2)
    vocab = Counter(t for v in toks.values() if v for t in set(v))
    want = {}
    for q in ["alaska", "california"]:
        k = 0 if len(q) <= 2 else 1 if len(q) <= 5 else 2
        cands = sorted((osa_distance_py(q, t), t) for t in vocab if osa_distance_py(q, t) <= k)[:50]
        blended = max(vocab[t] for _, t in cands)
        for d, t in cands:
            want[(q, t)] = (d, round(1 - d / min(len(q), len(t)), 9), vocab[t], blended)
    assert got == want
    assert ("alaska", "alsaka") in got and ("california", "califrnia") in got


def test_faceted_search_facets(events, analyzer):
    r = search.faceted_search_of(events, analyzer, "Alaska", min_magnitude=2.0)
    hits = [h.id for h in r.hits.collect()]
    assert hits == ["e8", "e2", "e1"]
    assert r.count.first()[0] == 3
    assert [(h.bucket, h.n_events) for h in r.histogram.collect()] == [(3.0, 1), (3.5, 0), (4.0, 0), (4.5, 1), (5.0, 0), (5.5, 0), (6.0, 1)]


def test_partial_match_finds_fragment(events):
    got = {r.id: r.n_grams for r in search.partial_match_of(events, "Alas").collect()}
    assert got == {"e1": 3, "e2": 3, "e8": 3}


def test_count_matches_capped(events, analyzer):
    r = search.count_matches_of(events, analyzer, "alaska", cap=2).first()
    assert (r.n_matches, r.total_capped, r.relation) == (3, 2, "gte")
    none = search.count_matches_of(events, analyzer, "nowhere").first()
    assert (none.n_matches, none.max_score, none.relation) == (0, None, "eq")


def test_saved_search_counts_brute_force(spark, events, analyzer):
    # Made-up saved requests for the test, including a null and an empty text.
    reqs = [
        (1, "Alaska", "place", "exact", None, 10),
        (2, "Alaska", "both", "exact", 3.5, 10),
        (3, "Califronia", "place", "fuzzy", None, 10),
        (4, "Alas", "place", "partial", None, 10),
        (5, None, "place", "exact", None, 10),
        (6, "  ", "title", "partial", None, 10),
        (7, "seismic", "title", "fuzzy", 6.0, 10),
    ]
    searches = spark.createDataFrame(reqs, "search_id bigint, query_text string, field string, mode string, min_magnitude double, top_k int")
    got = {r.search_id: r.n_matches for r in batch_search.saved_search_match_counts_of(searches, events, analyzer).collect()}
    assert got == {1: 3, 2: 2, 3: 2, 4: 3, 5: 0, 6: 0, 7: 1}
    hits = batch_search.batch_saved_searches_of(searches, events, analyzer).collect()
    by_search = Counter(h.search_id for h in hits)
    assert by_search == {1: 3, 2: 2, 3: 2, 4: 3, 7: 1}
