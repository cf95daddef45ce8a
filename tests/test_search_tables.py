"""Ranked and fuzzy search on a real table against a pure-Python computation of the same rules."""

import math
from collections import Counter

import duckdb
import pytest
import regex

from seiscope.operators.fuzzy import osa_distance_py
from seiscope.operators.text import WORD_PATTERN
from seiscope.plans import search


def _load(data_dir):
    stop = {w for (w,) in duckdb.sql(f"SELECT word FROM '{data_dir}/stop_words.parquet'").fetchall()}
    rows = duckdb.sql(
        f"SELECT id, magnitude, place, title, type, tsunami FROM '{data_dir}/quake_index.parquet'"
    ).fetchall()
    return stop, rows


def _tokens(text, stop):
    if text is None:
        return None
    return [w for w in regex.findall(WORD_PATTERN, text.lower()) if w not in stop]


def _bm25(tf, df, n, avgdl, dl):
    return math.log(1 + (n - df + 0.5) / (df + 0.5)) * tf * 2.2 / (tf + 1.2 * (0.25 + 0.75 * dl / avgdl))


def _field(rows, idx, stop):
    toks = {r[0]: _tokens(r[idx], stop) for r in rows}
    docs = [t for t in toks.values() if t]
    return toks, len(docs), sum(len(t) for t in docs) / len(docs), Counter(w for t in docs for w in set(t))


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def table(request, data_root):
    data_dir = f"{data_root}/{request.param}"
    return data_dir, *_load(data_dir)


def test_ranked_search_matches_python(spark, table):
    data_dir, stop, rows = table
    place, pn, pavg, pdf = _field(rows, 2, stop)
    title, tn, tavg, tdf = _field(rows, 3, stop)
    scored = []
    for r in rows:
        p, t = place[r[0]] or [], title[r[0]] or []
        sp = 3 * _bm25(p.count("california"), pdf["california"], pn, pavg, len(p)) if "california" in p else 0.0
        st = 2 * _bm25(t.count("california"), tdf["california"], tn, tavg, len(t)) if "california" in t else 0.0
        if (sp or st) and r[1] is not None and r[1] >= 2.5 and r[4] == "earthquake":
            score = max(sp, st) + (2 if r[1] >= 4.5 else 0) + (3 if r[5] == 1 else 0)
            scored.append((-score, -r[1], r[0]))
    want = [(i, round(-s, 9)) for s, _, i in sorted(scored)[:15]]
    got = [(h.id, round(h.score, 9)) for h in search.ranked_search(spark, data_dir).collect()]
    assert got == want


def test_fuzzy_search_matches_python(spark, table):
    data_dir, stop, rows = table
    fields = {"place": _field(rows, 2, stop), "title": _field(rows, 3, stop)}
    total = Counter()
    for field, words, boost in [("place", ["california"], 2.0), ("place", ["alaska"], 1.5), ("place", ["oklahoma"], 1.0), ("title", ["seismic", "earthquake"], 1.2)]:
        toks, n, avgdl, df = fields[field]
        for q in words:
            k = 0 if len(q) <= 2 else 1 if len(q) <= 5 else 2
            exp = sorted((osa_distance_py(q, t), t) for t in df if abs(len(t) - len(q)) <= k and osa_distance_py(q, t) <= k)[:50]
            if not exp:
                continue
            blended = max(df[t] for _, t in exp)
            for d, t in exp:
                w = 1 - d / min(len(q), len(t))
                for r in rows:
                    tk = toks[r[0]] or []
                    if t in tk:
                        total[r[0]] += boost * w * _bm25(tk.count(t), blended, n, avgdl, len(tk))
    mags = {r[0]: r[1] for r in rows}
    scored = sorted((-(s * math.sqrt(1.2 * mags[i])), i) for i, s in total.items() if mags[i] is not None and mags[i] >= 1.5)
    want = [(i, round(-s, 9)) for s, i in scored[:20]]
    got = [(h.id, round(h.score, 9)) for h in search.fuzzy_search(spark, data_dir).collect()]
    assert got == want


def _grams(words):
    return {w[i : i + n] for w in words for n in (3, 4) for i in range(len(w) - n + 1)}


def test_saved_search_counts_match_python(spark, table):
    from seiscope.plans import batch_search

    data_dir, stop, rows = table
    requests = duckdb.sql(
        f"SELECT search_id, query_text, field, mode, min_magnitude FROM '{data_dir}/saved_searches.parquet'"
    ).fetchall()
    words_of = {f: {r[0]: [w for w in regex.findall(WORD_PATTERN, r[i].lower())] if r[i] is not None else [] for r in rows} for f, i in (("place", 2), ("title", 3))}
    toks_of = {f: {k: [w for w in v if w not in stop] for k, v in m.items()} for f, m in words_of.items()}
    vocab = {f: sorted({w for v in m.values() for w in v}) for f, m in toks_of.items()}
    mags = {r[0]: r[1] for r in rows}
    want = {}
    for sid, text, field, mode, min_mag in requests:
        fields = ["place", "title"] if field == "both" else [field]
        qwords = [w for w in regex.findall(WORD_PATTERN, text.lower())] if text is not None else []
        hits = set()
        for f in fields:
            if mode == "partial":
                q = _grams(qwords)
                hits |= {i for i, ws in words_of[f].items() if q & _grams(ws)}
                continue
            q = [w for w in qwords if w not in stop]
            targets = set(q)
            if mode == "fuzzy":
                targets = set()
                for w in q:
                    k = 0 if len(w) <= 2 else 1 if len(w) <= 5 else 2
                    near = sorted((osa_distance_py(w, t), t) for t in vocab[f] if abs(len(t) - len(w)) <= k and osa_distance_py(w, t) <= k)
                    targets |= {t for _, t in near[:50]}
            hits |= {i for i, ws in toks_of[f].items() if targets & set(ws)}
        want[sid] = sum(1 for i in hits if min_mag is None or (mags[i] is not None and mags[i] >= min_mag))
    got = {r.search_id: r.n_matches for r in batch_search.saved_search_match_counts(spark, data_dir).collect()}
    assert got == want


def test_analysis_tables_match_python(spark, table):
    data_dir, stop, rows = table
    got_tokens = {(r.id, r.field): r.tokens for r in search.analyze_text(spark, data_dir).collect()}
    want_tokens = {}
    for r in rows:
        for f, i in (("place", 2), ("title", 3)):
            if r[i] is not None:
                want_tokens[(r[0], f)] = _tokens(r[i], stop)
    assert got_tokens == want_tokens

    got_grams = {(r.id, r.gram): r.n for r in search.ngram_terms(spark, data_dir).collect()}
    want_grams = Counter()
    for r in rows:
        if r[2] is not None:
            for w in regex.findall(WORD_PATTERN, r[2].lower()):
                for n in (3, 4):
                    for i in range(len(w) - n + 1):
                        want_grams[(r[0], w[i:i + n])] += 1
    assert got_grams == dict(want_grams)

    stats = {(r.field, r.term): (r.df, r.n_docs, round(r.avgdl, 9)) for r in search.term_statistics_query(spark, data_dir).collect()}
    toks, n, avgdl, df = _field(rows, 2, stop)
    assert {t: v for (f, t), v in stats.items() if f == "place"} == {t: (c, n, round(avgdl, 9)) for t, c in df.items()}


def test_highlights_match_python(spark, table):
    data_dir, stop, rows = table
    piece = regex.compile(f"({WORD_PATTERN}|[^\\p{{L}}\\p{{M}}\\p{{N}}]+)")
    want = {}
    for r in rows:
        toks = _tokens(r[2], stop) or []
        if {"norvik", "alaska"} & set(toks):
            parts = piece.findall(r[2])
            marked = [f"<em>{p}</em>" if p.lower() in ("norvik", "alaska") else p for p in parts]
            want[r[0]] = ("".join(marked), sum(1 for p in parts if p.lower() in ("norvik", "alaska")))
    got = {r.id: (r.place_highlight, r.n_marked) for r in search.highlight_matches(spark, data_dir).collect()}
    assert got == want


def test_more_search_queries_match_python(spark, table):
    data_dir, stop, rows = table
    place, pn, pavg, pdf = _field(rows, 2, stop)
    title, tn, tavg, tdf = _field(rows, 3, stop)

    want_mm = {}
    for r in rows:
        p, t = place[r[0]] or [], title[r[0]] or []
        sp = 3 * _bm25(p.count("california"), pdf["california"], pn, pavg, len(p)) if "california" in p else 0.0
        st = 2 * _bm25(t.count("california"), tdf["california"], tn, tavg, len(t)) if "california" in t else 0.0
        if sp or st:
            want_mm[r[0]] = (round(max(sp, st), 9), "place" if sp >= st else "title")
    got_mm = {r.id: (round(r.score, 9), r.best_field) for r in search.multi_match_best_fields(spark, data_dir).collect()}
    assert got_mm == want_mm

    alaska = [_bm25(t.count("alaska"), pdf["alaska"], pn, pavg, len(t)) for t in place.values() if t and "alaska" in t]
    c = search.count_matches(spark, data_dir).first()
    assert (c.n_matches, round(c.max_score, 9), c.total_capped, c.relation) == (
        len(alaska), round(max(alaska), 9), min(len(alaska), 10000), "eq" if len(alaska) <= 10000 else "gte"
    )

    want_exp = {}
    for field, vocab, words in (("place", pdf, ["california", "alaska", "oklahoma"]), ("title", tdf, ["seismic", "earthquake"])):
        for q in words:
            k = 0 if len(q) <= 2 else 1 if len(q) <= 5 else 2
            near = sorted((osa_distance_py(q, t), t) for t in vocab if abs(len(t) - len(q)) <= k and osa_distance_py(q, t) <= k)[:50]
            for d, t in near:
                want_exp[(q, field, t)] = (d, vocab[t], max(vocab[x] for _, x in near))
    got_exp = {(r.query_word, r.field, r.term): (r.distance, r.df, r.df_blended) for r in search.fuzzy_term_expansion(spark, data_dir).collect()}
    assert got_exp == want_exp

    q = {"ala", "las", "alas"}
    want_partial = {}
    for r in rows:
        if r[2] is None:
            continue
        g = {w[i:i + n] for w in regex.findall(WORD_PATTERN, r[2].lower()) for n in (3, 4) for i in range(len(w) - n + 1)}
        if q & g:
            want_partial[r[0]] = len(q & g)
    assert {r.id: r.n_grams for r in search.partial_match(spark, data_dir).collect()} == want_partial
