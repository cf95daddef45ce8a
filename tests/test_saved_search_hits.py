"""Hits of saved searches against scores computed in plain Python from the stated rule."""

import math
from collections import Counter, defaultdict
from pathlib import Path

import pyarrow.dataset
import pytest
import regex

from seiscope.plans import batch_search
from seiscope.plans.common import load_index, load_saved_searches, load_stop_words
from seiscope.session import shared_root

WORD = regex.compile(r"[\p{L}\p{M}\p{N}]+(?:(?:(?<=\p{N})[.,](?=\p{N})|(?<=\p{L})['’](?=\p{L}))[\p{L}\p{M}\p{N}]+)*")


def edits(a, b):
    d = {(i, -1): i + 1 for i in range(-1, len(a))} | {(-1, j): j + 1 for j in range(-1, len(b))}
    for i in range(len(a)):
        for j in range(len(b)):
            d[i, j] = min(d[i - 1, j] + 1, d[i, j - 1] + 1, d[i - 1, j - 1] + (a[i] != b[j]))
            if i and j and a[i] == b[j - 1] and a[i - 1] == b[j]:
                d[i, j] = min(d[i, j], d[i - 2, j - 2] + 1)
    return d[len(a) - 1, len(b) - 1]


def grams(words):
    return [w[i : i + n] for w in words for n in (3, 4) for i in range(len(w) - n + 1)]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_hits_follow_the_rule(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    stop = {r.word for r in load_stop_words(spark, data_dir).collect()}
    events = load_index(spark, data_dir).select("id", "place", "title", "magnitude").collect()
    searches = load_saved_searches(spark, data_dir).limit(60).collect()
    terms = defaultdict(dict)
    for e in events:
        for f in ("place", "title"):
            found = WORD.findall((e[f] or "").lower())
            terms[f, "words"][e.id] = Counter(w for w in found if w not in stop)
            terms[f, "grams"][e.id] = Counter(grams(found))
    stats = {}
    for form, per_event in terms.items():
        sizes = [c.total() for c in per_event.values() if c]
        df = Counter(t for c in per_event.values() for t in c)
        stats[form] = len(sizes), sum(sizes) / len(sizes), df
    want = {}
    for s in searches:
        words = list(dict.fromkeys(WORD.findall((s.query_text or "").lower())))
        scores = defaultdict(float)
        for f in ("place", "title") if s.field == "both" else (s.field,):
            form = (f, "grams" if s.mode == "partial" else "words")
            n, avgdl, df = stats[form]
            wanted = []
            if s.mode == "partial":
                wanted = [(g, 1.0, df[g]) for g in dict.fromkeys(grams(words))]
            else:
                for w in (w for w in words if w not in stop):
                    k = 0 if s.mode == "exact" or len(w) <= 2 else 1 if len(w) <= 5 else 2
                    near = sorted((edits(w, t), t) for t in df if abs(len(t) - len(w)) <= k and (k or t == w))
                    near = [(d, t) for d, t in near if d <= k][:50]
                    top = max((df[t] for _, t in near), default=0)
                    wanted += [(t, 1 - d / min(len(w), len(t)), top) for d, t in near]
            boost = {"place": 3, "title": 2}[f] if s.field == "both" else 1
            for e in events:
                if s.min_magnitude is not None and (e.magnitude is None or e.magnitude < s.min_magnitude):
                    continue
                held = terms[form][e.id]
                dl, hit = held.total(), [(t, x, m) for t, x, m in wanted if t in held]
                if hit:
                    score = sum(
                        x * math.log(1 + (n - m + 0.5) / (m + 0.5)) * held[t] * 2.2 / (held[t] + 1.2 * (0.25 + 0.75 * dl / avgdl))
                        for t, x, m in hit
                    )
                    scores[e.id] = max(scores[e.id], boost * score)
        best = sorted(((-round(v, 6), i) for i, v in scores.items()))[: s.top_k]
        want |= {(s.search_id, rank): -v for rank, (v, i) in enumerate(best, 1)}
    chosen = [s.search_id for s in searches]
    got = batch_search.batch_saved_searches_hits(spark, data_dir).where(batch_search.F.col("search_id").isin(chosen)).collect()
    assert {(r.search_id, r["rank"]) for r in got} == set(want)
    for r in got:
        assert r.score == pytest.approx(want[r.search_id, r["rank"]], abs=2e-6)


def test_small_blocks_and_parts_give_the_same(spark, data_root, monkeypatch):
    data_dir = f"{data_root}/sf0.001"

    def found(query):
        return sorted(map(str, query(spark, data_dir).collect()))

    queries = batch_search.saved_search_match_counts, batch_search.batch_saved_searches_hits, batch_search.batch_saved_searches
    whole = [found(q) for q in queries]
    monkeypatch.setattr(batch_search, "BLOCK_EVENTS", 40)
    monkeypatch.setattr(batch_search, "PART_REQUESTS", 4)
    assert [found(q) for q in queries] == whole


def test_terms_and_events_are_not_stored_as_pairs(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    root = Path(shared_root(spark).removeprefix("file:")) / "seiscope"
    before = set(root.glob("*/*"))
    batch_search.batch_saved_searches_hits(spark, data_dir)
    rows = {p.parent.name: pyarrow.dataset.dataset(p, format="parquet").count_rows() for p in set(root.glob("*/*")) - before}
    rows.pop("block_hits")
    assert rows and max(rows.values()) <= load_index(spark, data_dir).count()


def test_only_requested_terms_are_stored(spark):
    # Made-up events and requests for the test.
    events = [("a", 2.0, "5 km N of Norvik, Alaska", "M 2.0 - Norvik, Alaska"), ("b", 3.0, "Nevada", "M 3.0 - Nevada")]
    events = spark.createDataFrame(events, "id string, magnitude double, place string, title string")
    requests = [(1, "Alaska", "place", "exact", None, 10), (2, "Alas", "title", "partial", None, 10)]
    searches = spark.createDataFrame(requests, "search_id long, query_text string, field string, mode string, min_magnitude double, top_k int")
    folder = Path(shared_root(spark).removeprefix("file:")) / "seiscope" / "event_blocks"
    before = set(folder.glob("*"))
    counts = batch_search.saved_search_match_counts_of(searches, events, batch_search.Analyzer(["of"])).collect()
    assert sorted(map(tuple, counts)) == [(1, 1), (2, 1)]
    (written,) = set(folder.glob("*")) - before
    terms = {t for row in pyarrow.dataset.dataset(written, format="parquet").to_table()["terms"].to_pylist() for t in row}
    assert terms == {"place alaska", "title.ngram ala", "title.ngram las", "title.ngram alas"}
