"""Jobs that keep a table: replacing it, resuming, and falling back to its export."""

import datetime as dt
import uuid

import pytest
from pyspark.sql import functions as F

from seiscope.plans import analyses, ingest
from seiscope.plans.common import load_index, load_messages
from seiscope.schema import INDEX_COLUMNS
from seiscope.sources.monthly import MonthlyTable
from seiscope.sources.sinks import export_table, stored
from seiscope.sources.tables import in_time_range
from seiscope.streaming.feed_stream import live_feed_stream
from seiscope.streaming.topic_stream import ingest_topic_stream


def rows(df):
    return sorted((tuple(r) for r in df.select(INDEX_COLUMNS).collect()), key=lambda r: r[0])


def new_name() -> str:
    return f"events_{uuid.uuid4().hex}"


def files_by_month(table):
    names = {}
    for path in table.read().inputFiles():
        names.setdefault(path.split("month=")[1][:10], set()).add(path)
    return names


def test_merge_goes_on_with_the_table_of_the_last(spark, small_dir):
    name = new_name()
    first = rows(ingest.merge_topic_into_index(spark, small_dir, name))
    assert first == rows(ingest.merge_topic_into_index_of(load_index(spark, small_dir), load_messages(spark, small_dir)))
    table = MonthlyTable(spark, name)
    # A made-up event that only the stored table holds outlives the next merge.
    own = stored(table.read().limit(1).withColumns({"id": F.lit("only here"), "n": F.lit(1)}), "own_event")
    table.merge(own, "n")
    again = ingest.merge_topic_into_index(spark, small_dir, name)
    assert rows(again.where("id <> 'only here'")) == first
    assert again.count() == len(first) + 1


def test_changes_rewrite_only_their_months(spark, small_dir):
    table = MonthlyTable(spark)
    events = load_index(spark, small_dir)
    table.create(events)
    files = files_by_month(table)
    # Made up: an event revised in its month, one moved from May to June, and a month left without events.
    march, may = (events.where(F.trunc("time", "month") == F.lit(m).cast("date")).orderBy("id").limit(1) for m in ("2025-03-01", "2025-05-01"))
    later = may.withColumn("time", F.col("time") + F.expr("INTERVAL 31 DAYS"))
    changes = stored(march.withColumn("magnitude", F.lit(9.5)).unionAll(later).withColumn("n", F.lit(1)), "changes")
    after = table.merge(changes, "n", seen=7)
    assert rows(after) == rows(ingest.upsert(events, changes, "id", "n", INDEX_COLUMNS))
    changed = {m for m, paths in files_by_month(table).items() if files.get(m) != paths}
    assert changed == {"2025-03-01", "2025-05-01", "2025-06-01"}
    assert table.noted("seen") == 7
    whole = events.where(F.trunc("time", "month") == F.lit("2025-07-01").cast("date")).withColumn("n", F.lit(1))
    table.merge(stored(whole.withColumn("time", F.lit("2025-08-02").cast("timestamp")), "changes"), "n")
    assert table.read().where("month = '2025-07-01'").count() == 0
    assert table.read().count() == events.count() == table.read().select("id").distinct().count()


def test_repeated_merge_changes_nothing(spark, small_dir, monkeypatch):
    table = MonthlyTable(spark)
    events = load_index(spark, small_dir)
    table.create(events)
    change = stored(events.limit(1).withColumns({"magnitude": F.lit(9.5), "n": F.lit(1)}), "changes")
    with monkeypatch.context() as stop:
        stop.setattr(MonthlyTable, "note", lambda *_, **__: 1 / 0)  # as if the job was lost here
        with pytest.raises(ZeroDivisionError):
            table.merge(change, "n", seen=1)
    table.merge(change, "n", seen=1)
    assert rows(table.read()) == rows(ingest.upsert(events, change, "id", "n", INDEX_COLUMNS))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_daily_refresh_equals_a_merge_per_day(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    messages = load_messages(spark, data_dir)
    stored = {r.id for r in load_index(spark, data_dir).select("id").collect()}
    days = {}
    for r in messages.select("topic_partition", "topic_offset", "msg_time").distinct().collect():
        days.setdefault(r.msg_time.astimezone(dt.timezone.utc).date(), set()).add(r[:2])
    valid = {(r.topic_partition, r.topic_offset): r.id for r in ingest.decode_messages(spark, data_dir).collect()}
    want = []
    for day in sorted(days):
        ids = {valid[k] for k in days[day] if k in valid}
        want.append((day, len(days[day]), len(days[day] - set(valid)), len(ids - stored), len(ids & stored), len(ids | stored)))
        stored |= ids
    # The first half of the days, then the rest, then nothing new.
    half = dt.datetime.combine(sorted(days)[len(days) // 2], dt.time(), dt.timezone.utc)
    table, landed = MonthlyTable(spark), load_index(spark, data_dir)
    got = ingest.refresh_index(table, landed, messages.where(F.col("msg_time") < half)).collect()
    got += ingest.refresh_index(table, landed, messages).collect()
    assert sorted(tuple(r) for r in got) == want
    after = rows(table.read())
    assert len(after) == want[-1][-1]
    assert ingest.refresh_index(table, landed, messages).collect() == []
    assert rows(table.read()) == after


def test_refresh_goes_on_in_the_middle_of_a_day(spark, small_dir):
    messages, landed = load_messages(spark, small_dir), load_index(spark, small_dir)
    day = messages.groupBy(F.to_date("msg_time").alias("day")).count().orderBy(F.desc("count")).first().day
    until = messages.where(F.to_date("msg_time") <= F.lit(day))
    middle = until.where(F.to_date("msg_time") == F.lit(day)).agg(F.expr("timestamp_seconds(median(unix_seconds(msg_time)))")).first()[0]
    once, twice = MonthlyTable(spark), MonthlyTable(spark)
    whole = {r.run_date: r for r in ingest.refresh_index(once, landed, until).collect()}
    first = ingest.refresh_index(twice, landed, until.where(F.col("msg_time") <= F.lit(middle))).collect()
    second = ingest.refresh_index(twice, landed, until).collect()
    assert [r.run_date for r in second] == [day] and second[0].n_records > 0
    assert rows(twice.read()) == rows(once.read())
    assert sum(r.n_records for r in first if r.run_date == day) + second[0].n_records == whole[day].n_records
    assert second[0].n_events == whole[day].n_events


def test_event_table_is_replaced_and_read_by_month(spark, mid_dir, capsys):
    name = new_name()
    ingest.create_event_table(spark, mid_dir, name)
    table = ingest.create_event_table(spark, mid_dir, name)
    events = load_index(spark, mid_dir)
    assert rows(table) == rows(events)
    assert table.where(F.col("month") != F.trunc("time", "month")).count() == 0
    start, end = (dt.datetime(2025, m, 10, tzinfo=dt.timezone.utc) for m in (4, 5))
    part = in_time_range(table, start, end)
    assert rows(part) == rows(events.where((F.col("time") >= F.lit(start)) & (F.col("time") < F.lit(end))))
    part.explain("formatted")
    assert "PartitionFilters: [isnotnull(month" in capsys.readouterr().out


def test_streams_resume_at_their_location(spark, small_dir, scratch):
    for job in (ingest_topic_stream, live_feed_stream):
        location = f"{scratch}/{job.__name__}"
        first = sorted(job(spark, small_dir, location).collect())
        files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(f"{location}/table").count()
        assert sorted(job(spark, small_dir, location).collect()) == first
        assert spark.read.format("binaryFile").option("recursiveFileLookup", True).load(f"{location}/table").count() == files
    lost = spark.read.parquet(f"{scratch}/live_feed_stream/table/polls_to_repeat")
    assert {"page_id", "range_start", "range_end"} <= set(lost.columns)


def test_batch_run_uses_the_export_when_the_table_is_damaged_or_missing(spark, small_dir, scratch):
    want = analyses.batch_analysis_run(spark, small_dir).collect()
    export = export_table(load_index(spark, small_dir), f"{scratch}/missing/quake_index.json")
    assert analyses.batch_analysis_run(spark, f"{scratch}/missing").collect() == want
    # A sound first file and a damaged second one (made-up text in place of a table).
    load_index(spark, small_dir).write.parquet(f"{scratch}/damaged/quake_index.parquet")
    with open(f"{scratch}/damaged/quake_index.parquet/part-99999.parquet", "w") as fh:
        fh.write("not a parquet file")
    assert analyses.batch_analysis_run(spark, f"{scratch}/damaged", export).collect() == want


def test_report_holds_every_analysis(spark, small_dir, scratch):
    export = export_table(load_index(spark, small_dir), f"{scratch}/export")
    report = analyses.analysis_report(spark, f"{scratch}/none", export).collect()
    by_analysis = {}
    for r in report:
        by_analysis.setdefault(r.analysis, {})[r.group_key] = (r.n_events, r.mag_avg)
    want = {r.region: (r.n_events, r.mag_avg) for r in analyses.top_regions(spark, small_dir).collect()}
    assert by_analysis["region"] == want
    assert by_analysis["day"] == {str(r.date): (r.n_events, r.mag_avg) for r in analyses.daily_activity(spark, small_dir).collect()}
    assert set(by_analysis) == {"global", "region", "day", "depth", "mag_type"}
    assert list(by_analysis["global"]) == ["all"]
