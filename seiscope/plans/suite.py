"""The standing searches run in one go: each response saved, and a report per query.

A failing query is recorded as "error" and the others still run.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seiscope.operators.text import Analyzer
from seiscope.plans.common import load_index, load_stop_words
from seiscope.plans.profiles import distribution_profile_of
from seiscope.plans.search import faceted_search_of, fuzzy_search_of, ranked_search_of
from seiscope.plans.timelines import timeline_of
from seiscope.session import new_output_dir
from seiscope.sources.sinks import write_json

log = logging.getLogger(__name__)
REPORT_SCHEMA = "query_name string, status string, n_matches bigint, n_returned bigint"


@dataclass
class Response:
    """What one standing query produced: named result tables, its match count, its hit count."""

    parts: dict[str, DataFrame]
    matches: DataFrame | None
    hits: DataFrame | None
    cached: list[DataFrame] = field(default_factory=list)  # released once the response is saved


def _ranked(events: DataFrame, analyzer: Analyzer) -> Response:
    r = ranked_search_of(events, analyzer)
    return Response({"hits": r.hits}, r.matches, r.hits)


def _profile(events: DataFrame, analyzer: Analyzer) -> Response:
    p = distribution_profile_of(events)
    return Response(
        {"by_type": p.by_type, "depth_ranges": p.depth_ranges, "global_percentiles": p.global_percentiles},
        events,
        None,
    )


def _faceted(events: DataFrame, analyzer: Analyzer) -> Response:
    r = faceted_search_of(events, analyzer)
    # Five results read the same matches; keep them once for the run.
    r.matches.persist()
    parts = {"hits": r.hits, "count": r.count, "stats": r.stats, "places": r.places, "histogram": r.histogram}
    return Response(parts, r.matches, r.hits, [r.matches])


def _fuzzy(events: DataFrame, analyzer: Analyzer) -> Response:
    r = fuzzy_search_of(events, analyzer)
    return Response({"hits": r.hits}, r.matches, r.hits)


def _timeline(events: DataFrame, analyzer: Analyzer) -> Response:
    t = timeline_of(events)
    return Response({"weekly": t.weekly, "global_stats": t.global_stats, "monthly": t.monthly}, events, None)


STANDING_QUERIES: dict[str, Callable[[DataFrame, Analyzer], Response]] = {
    "ranked_search": _ranked,
    "distribution_profile": _profile,
    "faceted_search": _faceted,
    "fuzzy_search": _fuzzy,
    "weekly_timeline": _timeline,
}


def run_suite(events: DataFrame, analyzer: Analyzer, out_dir: str, queries=STANDING_QUERIES) -> list[tuple]:
    """Run each query, write every part of its response as JSON under ``out_dir/<query>``, and
    return one report row per query."""
    report = []
    for name, build in queries.items():
        resp = None
        try:
            resp = build(events, analyzer)
            for part, df in resp.parts.items():
                write_json(df, f"{out_dir}/{name}/{part}")
            n_matches = resp.matches.count() if resp.matches is not None else 0
            n_returned = resp.hits.count() if resp.hits is not None else 0
            report.append((name, "ok", int(n_matches), int(n_returned)))
        except Exception:
            log.exception("standing query %s failed", name)
            report.append((name, "error", None, None))
        finally:
            for df in resp.cached if resp else ():
                df.unpersist()
    return report


def search_suite_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the five standing queries over the stored events, save each response below the
    shared folder, and return the run report."""
    events = load_index(spark, data_dir)
    analyzer = Analyzer.from_table(load_stop_words(spark, data_dir))
    out = new_output_dir(spark, "search_suite")
    rows = run_suite(events, analyzer, out)
    report = spark.createDataFrame(rows, REPORT_SCHEMA)
    report.write.mode("errorifexists").parquet(f"{out}/_report")
    return spark.read.schema(REPORT_SCHEMA).parquet(f"{out}/_report").orderBy(F.col("query_name"))
