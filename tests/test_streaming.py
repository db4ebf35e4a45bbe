"""Streaming jobs: final results equal batch runs and brute force, across batch splits and restarts."""

import os
import tempfile

import pandas as pd
import pytest
from pyspark.sql import functions as F

from kpiloom.operators.current import latest_versions
from kpiloom.operators.star import flat_incident_view
from kpiloom.plans import questions as batch_questions
from kpiloom.plans import streams
from kpiloom.sources.schemas import FACT_INCIDENT
from kpiloom.sources.tables import Tables
from kpiloom.streaming.ingest import ALERT_ABOVE, daily_kpis, incident_feed, run_incident_ingest
from kpiloom.plans.incident import incident_current_upsert
from kpiloom.streaming.monitors import (
    LATE_SCHEMA,
    alarm_sessions,
    first_arrivals,
    hourly_incident_partials,
    hourly_rows,
    late_records,
    run_alarm_sessions,
    run_hourly_arrivals,
    run_late_records,
)
from tests.compare import assert_same_rows


@pytest.fixture(scope="module")
def split_feed(spark, sf0001):
    """The feed of sf0.001 cut into four arrival-ordered files written one after another."""
    folder = tempfile.mkdtemp(prefix="kpiloom-feed-")
    fact = Tables(spark, sf0001).fact_incident
    secs = fact.select(F.unix_micros("load_ts").alias("t")).toPandas().t.quantile([0.25, 0.5, 0.75]).tolist()
    edges = [None, *secs, None]
    parts = []
    for i in range(4):
        t = F.unix_micros("load_ts")
        cond = F.lit(True)
        if edges[i] is not None:
            cond = cond & (t > edges[i])
        if edges[i + 1] is not None:
            cond = cond & (t <= edges[i + 1])
        parts.append(fact.where(cond))
    return folder, parts


def _write_part(df, folder, i):
    df.coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, f"stage-{i}"))
    staged = os.path.join(folder, f"stage-{i}")
    name = [f for f in os.listdir(staged) if f.endswith(".parquet")][0]
    feed = os.path.join(folder, "feed")
    os.makedirs(feed, exist_ok=True)
    os.rename(os.path.join(staged, name), os.path.join(feed, f"part-{i}.parquet"))


def test_ingest_survives_restart_and_matches_batch(spark, sf0001, split_feed):
    folder, parts = split_feed
    t = Tables(spark, sf0001)
    out = tempfile.mkdtemp(prefix="kpiloom-ingest-")
    for i in range(2):
        _write_part(parts[i], folder, i)
    feed = incident_feed(spark, os.path.join(folder, "feed"), max_files_per_trigger=1)
    run_incident_ingest(spark, feed, out, t.dim_date, t.dim_site, t.dim_vendortechnology)
    # The job stops here; two more files arrive and the job restarts from its checkpoint.
    for i in range(2, 4):
        _write_part(parts[i], folder, i)
    feed = incident_feed(spark, os.path.join(folder, "feed"), max_files_per_trigger=1)
    sink = run_incident_ingest(spark, feed, out, t.dim_date, t.dim_site, t.dim_vendortechnology)
    assert len(sink.current.versions()) == 4

    want_current = latest_versions(t.fact_incident)
    assert_same_rows(sink.current.read_latest().collect(), want_current.collect())

    flat = flat_incident_view(want_current, t.dim_date, t.dim_site, t.dim_vendortechnology)
    want_daily = daily_kpis(flat)
    got_daily = sink.daily.read_latest()
    assert_same_rows(got_daily.collect(), want_daily.collect())
    from kpiloom.operators.quality import validate_feed

    quarantined = sink.quarantined().select("incident_id", "load_ts", "reasons")
    want_rejected = validate_feed(t.fact_incident, t.dim_date, t.dim_site, t.dim_vendortechnology).select(
        "incident_id", "load_ts", "reasons"
    )
    assert_same_rows(quarantined.collect(), want_rejected.collect())
    got_alerts = sink.alerts.read_latest()
    want_alerts = want_daily.where(F.col("sla_breach_rate") > ALERT_ABOVE).select("date", "incident_count", "sla_breach_rate")
    assert_same_rows(got_alerts.collect(), want_alerts.collect())
    events = sink.alert_log().toPandas()
    raised, retracted = events[events.event == "raised"], events[events.event == "retracted"]
    assert set(got_alerts.toPandas().date) <= set(raised.date)
    for day in retracted.date:
        assert raised[raised.date == day].batch_id.min() < retracted[retracted.date == day].batch_id.max()


def test_replaying_a_batch_changes_nothing(spark, sf0001):
    t = Tables(spark, sf0001)
    out = tempfile.mkdtemp(prefix="kpiloom-replay-")
    from kpiloom.streaming.ingest import IncidentIngest

    sink = IncidentIngest(spark, out, t.dim_date, t.dim_site, t.dim_vendortechnology)
    batch = t.fact_incident
    sink(batch, 0)
    first = sink.current.read(0).collect()
    sink(batch, 0)
    sink(batch, 1)
    assert_same_rows(sink.current.read(1).collect(), first)
    # A later batch carrying an older version leaves the stored rows in place.
    old = batch.withColumn("load_ts", F.col("load_ts") - F.expr("INTERVAL 1 DAY")).withColumn("severity", F.lit("changed"))
    sink(old, 2)
    assert_same_rows(sink.current.read(2).collect(), first)
    assert_same_rows(sink.daily.read(2).collect(), sink.daily.read(0).collect())


def test_batch_touching_one_month_rewrites_only_that_month(spark, sf0001):
    t = Tables(spark, sf0001)
    out = tempfile.mkdtemp(prefix="kpiloom-months-")
    from kpiloom.operators.current import upsert_batch
    from kpiloom.sources.storage import PartitionedVersionedTable

    table = PartitionedVersionedTable(spark, f"{out}/current", FACT_INCIDENT)
    upsert_batch(table, t.fact_incident, 0)
    one_month = t.fact_incident.where(F.col("date_id").between(20240301, 20240331)).withColumn(
        "load_ts", F.col("load_ts") + F.expr("INTERVAL 1 DAY")
    )
    touched = upsert_batch(table, one_month, 1)
    assert touched == ["202403"]
    m0, m1 = table.manifest(0), table.manifest(1)
    assert set(m0) == set(m1)
    assert [p for p in m1 if m1[p] != m0[p]] == ["202403"]
    assert table.read(1).count() == table.read(0).count()


def test_stream_jobs_match_batch(spark, sf0001):
    fact = Tables(spark, sf0001).fact_incident.toPandas()
    # Late records: 48 hours or more after 00:00 UTC of the incident day.
    got = streams.stream_late_incidents(spark, sf0001).toPandas()
    f = fact.dropna(subset=["date_id"]).copy()
    day = pd.to_datetime(f.date_id.astype(int).astype(str), format="%Y%m%d", errors="coerce")
    f["delay"] = (f.load_ts - day).dt.total_seconds() / 3600
    want = f[f.delay >= 48].drop_duplicates(["incident_id", "load_ts"])
    assert len(got) == len(want)
    assert set(got.incident_id) == set(want.incident_id)

    hourly = streams.stream_arrival_hourly_counts(spark, sf0001).toPandas()
    fact["hour"] = fact.load_ts.dt.floor("h").dt.tz_localize(None)
    want_h = fact.groupby("hour").agg(arrivals=("incident_id", "size"), distinct_incidents=("incident_id", "nunique"))
    got_h = hourly.set_index("window_start").sort_index()
    assert len(got_h) == len(want_h)
    assert (got_h.arrivals.values == want_h.sort_index().arrivals.values).all()
    assert (got_h.distinct_incidents.values == want_h.sort_index().distinct_incidents.values).all()

    routed = streams.stream_question_routing(spark, sf0001).select("question_id", "kpis", "routed")
    want_r = batch_questions.routed_questions(spark, sf0001).select("question_id", "kpis", "routed")
    assert_same_rows(routed.collect(), want_r.collect())


def _brute_force_sessions(pdf):
    firsts = pdf.loc[pdf.groupby("incident_id").load_ts.idxmin()].dropna(subset=["site_id"])
    rows = []
    for site, g in firsts.sort_values(["site_id", "load_ts"]).groupby("site_id"):
        ts = list(g.load_ts)
        start, last, n = ts[0], ts[0], 1
        for x in ts[1:]:
            if (x - last).total_seconds() > 6 * 3600:
                if n >= 3:
                    rows.append((site, start, last, n))
                start, n = x, 0
            last = x
            n += 1
        if n >= 3:
            rows.append((site, start, last, n))
    return sorted((int(s), pd.Timestamp(a), pd.Timestamp(b), n) for s, a, b, n in rows)


def _as_tuples(df):
    return sorted(
        (int(r.site_id), pd.Timestamp(r.session_start), pd.Timestamp(r.session_end), int(r.incidents)) for r in df.itertuples()
    )


def test_batch_alarm_sessions_match_brute_force(spark, sf001):
    fact = Tables(spark, sf001).fact_incident
    got = alarm_sessions(first_arrivals(fact), block_hours=1).toPandas()
    assert _as_tuples(got) == _brute_force_sessions(fact.toPandas())


def test_streamed_alarm_sessions_survive_restart_and_files_in_reverse(spark, sf0001, split_feed):
    folder, parts = split_feed
    late_feed, out = tempfile.mkdtemp(prefix="kpiloom-reverse-"), tempfile.mkdtemp(prefix="kpiloom-storms-")
    for i in (3, 2, 1, 0):  # one file a run, the newest first; each run resumes on the same folder
        _write_part(parts[i], late_feed, i)
        sessions = run_alarm_sessions(spark, incident_feed(spark, os.path.join(late_feed, "feed"), max_files_per_trigger=1), out)
    # Started once more without a new file, nothing is redone.
    again = run_alarm_sessions(spark, incident_feed(spark, os.path.join(late_feed, "feed")), out).toPandas()
    got = sessions.toPandas()
    assert not got.duplicated(["site_id", "session_start"]).any()
    assert _as_tuples(got) == _as_tuples(again) == _brute_force_sessions(Tables(spark, sf0001).fact_incident.toPandas())


def test_alarm_sessions_of_one_hot_site(spark):
    # Minutes of arrival at one site: a gap of exactly six hours joins, one microsecond more doesn't.
    micros = [0, 5, 10, 370, 371, 731, 2000, 2001, 4000, 4001, 4002]
    times = [m * 60_000_000 + (1 if m >= 731 else 0) for m in micros]
    rows = spark.createDataFrame(list(enumerate(times)), "incident_id long, t long").select("incident_id", F.lit(7).cast("bigint").alias("site_id"), F.timestamp_micros("t").alias("first_ts"))
    found = alarm_sessions(rows).select(F.unix_micros("session_start"), F.unix_micros("session_end"), "incidents").collect()
    assert sorted(map(tuple, found)) == [(0, 371 * 60_000_000, 5), (4000 * 60_000_000 + 1, 4002 * 60_000_000 + 1, 3)]


def test_monitors_lose_nothing_when_files_arrive_in_reverse(spark, sf0001, split_feed):
    folder, parts = split_feed
    late_feed, sources = tempfile.mkdtemp(prefix="kpiloom-reverse-"), Tables(spark, sf0001).fact_incident
    want_hours = {r["window_start"]: (r["arrivals"], r["distinct_incidents"], r["late_arrivals"]) for r in hourly_rows(hourly_incident_partials(sources)).collect()}
    want_late = {(r["incident_id"], r["load_ts"]) for r in late_records(sources).collect()}
    hours_dir, late_dir = tempfile.mkdtemp(prefix="kpiloom-hours-"), tempfile.mkdtemp(prefix="kpiloom-late-")
    for i in (3, 2, 1, 0):  # one file a run, the newest first; each run resumes on the same folders
        _write_part(parts[i], late_feed, i)
        feed = incident_feed(spark, os.path.join(late_feed, "feed"), max_files_per_trigger=1)
        hours = run_hourly_arrivals(spark, feed, hours_dir).collect()
        late = run_late_records(spark, feed, late_dir).read_all(LATE_SCHEMA).collect()
    assert {r["window_start"]: (r["arrivals"], r["distinct_incidents"], r["late_arrivals"]) for r in hours} == want_hours
    assert len(late) == len(want_late) and {(r["incident_id"], r["load_ts"]) for r in late} == want_late


def test_upsert_adds_to_the_stored_table_and_follows_a_corrected_day(spark, sf0001, tmp_path):
    feed, out = Tables(spark, sf0001).fact_incident, str(tmp_path / "current")
    for half in (0, 1, 0):
        part = str(tmp_path / f"half-{half}")
        feed.where(F.pmod("incident_id", F.lit(2)) == half).write.mode("overwrite").parquet(f"{part}/fact_incident.parquet")
        incident_current_upsert(spark, part, out)
    again = incident_current_upsert(spark, sf0001, out)
    assert again.count() == again.select("incident_id").distinct().count() == feed.select("incident_id").distinct().count()
    moved = again.where("date_id < 20240601").orderBy("incident_id").limit(1)
    fixed = moved.withColumn("date_id", F.lit(20251205)).withColumn("load_ts", F.col("load_ts") + F.expr("INTERVAL 900 DAYS"))
    fixed.write.parquet(str(tmp_path / "fixed" / "fact_incident.parquet"))
    after = incident_current_upsert(spark, str(tmp_path / "fixed"), out)
    incident_id = moved.first()["incident_id"]
    assert after.count() == again.count()
    assert [r["date_id"] for r in after.where(F.col("incident_id") == incident_id).collect()] == [20251205]


