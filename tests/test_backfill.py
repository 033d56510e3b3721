"""Stored outputs: replacing exactly the selected days, clearing emptied days, reruns,
bad ranges, resuming after a stop, ingest and the days a new arrival day invalidates."""

import os

import pytest
from pyspark.sql import functions as F

from adfunnel import schema
from adfunnel.plans import backfill, details, reports
from adfunnel.sources import ingest, sink, tables
from tests.conftest import data_root

YEAR = 2025


def _folder(name="sf0.01"):
    return os.path.join(data_root(), name)


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda t: tuple((v is None, str(v)) for v in t))


def _expected(spark, output, log, payload, begin, end):
    f = backfill.Funnel(log, payload, "/unused", YEAR)
    return f.build(output, begin, end, None)


def _stored(spark, target, output):
    """A stored output read with its declared schema (the day stays a string)."""
    log = tables.read_log(spark, _folder())
    schema = _expected(spark, output, log, tables.read_payload(spark, _folder()), "20251001", None).schema
    return sink.read_days(spark, f"{target}/{output}", schema)


def test_backfill_stores_each_output_for_the_range(spark, scratch):
    log, payload = tables.read_log(spark, _folder()), tables.read_payload(spark, _folder())
    counts = backfill.run_backfill(log, payload, scratch, "20251003", "20251006", as_of_year=YEAR)
    got = {(r.output, r.bdp_day): r.row_count for r in counts.collect()}
    assert len(got) == 10 * 3
    for output in backfill.OUTPUTS:
        want = _expected(spark, output, log, payload, "20251003", "20251006")
        stored = _stored(spark, scratch, output)
        assert _rows(stored.select(*want.columns)) == _rows(want), output
        per_day = {r.bdp_day: r["count"] for r in want.groupBy("bdp_day").count().collect()}
        for day in ("20251003", "20251004", "20251005"):
            assert got[(output, day)] == per_day.get(day, 0)


def test_rebuild_replaces_only_selected_days_and_clears_emptied_days(spark, scratch):
    log, payload = tables.read_log(spark, _folder()), tables.read_payload(spark, _folder())
    outputs = ["customer_detail", "customer_summary", "registration_cube"]
    backfill.run_backfill(log, payload, scratch, "20251001", "20251008", outputs, YEAR, resume=False)
    before = {o: _rows(_stored(spark, scratch, o).where("bdp_day not in ('20251004', '20251005')")) for o in outputs}
    # The log changes: day 20251004 loses all its rows, 20251005 loses its customers.
    changed = log.where(F.col("bdp_day") != "20251004").where(
        ~((F.col("bdp_day") == "20251005") & (F.col("release_status") == "01"))
    )
    counts = backfill.run_backfill(changed, payload, scratch, "20251004", "20251006", outputs, YEAR, resume=False)
    got = {(r.output, r.bdp_day): r.row_count for r in counts.collect()}
    assert got[("customer_detail", "20251004")] == 0
    assert got[("customer_detail", "20251005")] == 0
    assert got[("registration_cube", "20251005")] > 0
    for o in outputs:
        after = _stored(spark, scratch, o)
        assert _rows(after.where("bdp_day not in ('20251004', '20251005')")) == before[o]
        assert after.where("bdp_day = '20251004'").count() == 0
    # A rerun with the same range stores the same rows.
    first = {o: _rows(_stored(spark, scratch, o)) for o in outputs}
    backfill.run_backfill(changed, payload, scratch, "20251004", "20251006", outputs, YEAR, resume=False)
    assert {o: _rows(_stored(spark, scratch, o)) for o in outputs} == first


@pytest.mark.parametrize("begin,end", [("20251005", "20251001"), ("20250231", "20250301"), ("2025-10-01", None)])
def test_bad_range_fails_before_writing(spark, scratch, begin, end):
    log, payload = tables.read_log(spark, _folder()), tables.read_payload(spark, _folder())
    with pytest.raises(ValueError):
        backfill.run_backfill(log, payload, scratch, begin, end)
    assert os.listdir(scratch) == []


def test_single_day_range(spark, scratch):
    log, payload = tables.read_log(spark, _folder()), tables.read_payload(spark, _folder())
    counts = backfill.run_backfill(log, payload, scratch, "20251010", "20251010", ["exposure_detail"])
    assert [r.bdp_day for r in counts.collect()] == ["20251010"]


def test_click_through_reports_match_exposures_once(spark, scratch, monkeypatch):
    rows = [("s1", "01", "a"), ("s1", "03", "a"), ("s1", "03", "a"), ("s1", "04", "b"), ("s2", "03", "a")]
    rows = [(s, stage, "d", "1", source, "c", None, 1_760_000_000_000, "20251010") for s, stage, source in rows]
    log = spark.createDataFrame(rows, schema.SESSION_LOG)
    payload = log.select("release_session", "exts").limit(0)
    real, calls = reports.matched_counts, []
    monkeypatch.setattr(reports, "matched_counts", lambda *a: calls.append(a) or real(*a))
    backfill.run_backfill(log, payload, scratch, "20251010", outputs=backfill.EXPOSURE_REPORTS, as_of_year=YEAR)
    assert len(calls) == 1
    found = spark.read.parquet(f"{scratch}/exposure_summary").select("sources", "expl", "rate").collect()
    assert sorted(map(tuple, found), key=str) == [("a", 2, 0.0), ("b", 0, None)]


def test_stored_customers_are_not_parsed_again(spark, scratch, monkeypatch):
    log, payload = tables.read_log(spark, _folder("sf0.001")), tables.read_payload(spark, _folder("sf0.001"))
    read = []
    limited = details.customers_of_sessions
    monkeypatch.setattr(details, "customers_of_sessions", lambda rows, *rest: read.append(rows) or limited(rows, *rest))
    outputs = ["customer_detail", "exposure_detail", "exposure_summary"]
    begin, end = backfill.log_day_span(log)
    backfill.run_backfill(log, payload, f"{scratch}/all", begin, end, outputs, 2025)
    assert read == []
    # A range takes only the other days from the log.
    backfill.run_backfill(log, payload, f"{scratch}/one", begin, None, outputs, 2025)
    assert [rows.where(F.col("bdp_day") == begin).count() for rows in read] == [0]
    assert _rows(_stored(spark, f"{scratch}/one", "exposure_summary")) == _rows(_expected(spark, "exposure_summary", log, payload, begin, None))


def test_clicks_are_read_from_stored_exposures(spark, scratch, monkeypatch):
    row = lambda session, stage, device: (session, stage, device, "1", "a", None, None, 1, "20250101")
    rows = [row("s1", "04", "d"), row("s1", "04", "d"), row("s1", "03", "d"), row("", "04", None), row(None, "04", "d"), row("s2", "04", "d")]
    log = spark.createDataFrame(rows, schema.SESSION_LOG)
    payload = spark.createDataFrame([("s1", '{"aid": "7"}'), ("s1", None), ("", "{}"), (None, "{}")], schema.SESSION_PAYLOAD)
    read, clicks = [], details.clicks
    monkeypatch.setattr(details, "clicks", lambda log, *args: read.append(log) or clicks(log, *args))
    backfill.run_backfill(log, payload, scratch, "20250101", outputs=("exposure_detail", "click_detail"), as_of_year=YEAR)
    assert all("/exposure_detail/" in file for file in read[0].inputFiles()) and read[0].inputFiles()
    want = clicks(log, payload, YEAR)
    assert _rows(_stored(spark, scratch, "click_detail").select(want.columns)) == _rows(want) and want.count() == 5


def test_resume_after_stop_matches_one_run(spark, scratch, monkeypatch, tmp_path):
    log, payload = tables.read_log(spark, _folder()), tables.read_payload(spark, _folder())
    clean = str(tmp_path / "clean")
    want_counts = _rows(backfill.run_backfill(log, payload, clean, "20251010", "20251013", as_of_year=YEAR))
    real_write = sink.write_days
    calls = {"n": 0}

    def failing_write(df, target, days=None, files_per_day=4):
        calls["n"] += 1
        if calls["n"] == 6:
            raise RuntimeError("stopped")  # a made-up failure in the middle of the run
        return real_write(df, target, days, files_per_day)

    monkeypatch.setattr(sink, "write_days", failing_write)
    with pytest.raises(RuntimeError):
        backfill.run_backfill(log, payload, scratch, "20251010", "20251013", as_of_year=YEAR)
    monkeypatch.setattr(sink, "write_days", real_write)
    got_counts = _rows(backfill.run_backfill(log, payload, scratch, "20251010", "20251013", as_of_year=YEAR))
    assert got_counts == want_counts
    for output in backfill.OUTPUTS:
        assert _rows(_stored(spark, scratch, output)) == _rows(_stored(spark, clean, output))


def test_input_that_changes_between_stop_and_resume_is_noticed(spark, scratch, monkeypatch):
    log, payload = tables.read_log(spark, _folder()), tables.read_payload(spark, _folder())
    outputs, day = ["exposure_detail", "registration_detail"], "20251010"
    real_write, written = sink.write_days, []

    def failing_write(df, target, days=None, files_per_day=4):
        if written:
            raise RuntimeError("stopped")  # a made-up failure after the first output
        written.append(target)
        return real_write(df, target, days, files_per_day)

    monkeypatch.setattr(sink, "write_days", failing_write)
    with pytest.raises(RuntimeError):
        backfill.run_backfill(log, payload, scratch, day, outputs=outputs)
    monkeypatch.setattr(sink, "write_days", real_write)
    # One more exposure, in the output that was already stored.
    changed = log.unionByName(log.where("release_status = '03' and bdp_day = '20251010'").limit(1))
    resumed = _rows(backfill.run_backfill(changed, payload, scratch, day, outputs=outputs))
    assert resumed == _rows(backfill.run_backfill(changed, payload, f"{scratch}/clean", day, outputs=outputs))


def test_changed_input_is_rebuilt_after_a_stop(spark, scratch, monkeypatch):
    log, payload = tables.read_log(spark, _folder()), tables.read_payload(spark, _folder())
    outputs, day = ["exposure_detail", "registration_detail"], "20251010"
    backfill.run_backfill(log, payload, scratch, day, outputs=outputs)
    changed = log.unionByName(log.where("release_status = '06'"))
    real_write, written = sink.write_days, []

    def failing_write(df, target, days=None, files_per_day=4):
        if written:
            raise RuntimeError("stopped")  # a made-up failure after the first output
        written.append(target)
        return real_write(df, target, days, files_per_day)

    monkeypatch.setattr(sink, "write_days", failing_write)
    with pytest.raises(RuntimeError):
        backfill.run_backfill(changed, payload, scratch, day, outputs=outputs)
    monkeypatch.setattr(sink, "write_days", real_write)
    resumed = _rows(backfill.run_backfill(changed, payload, scratch, day, outputs=outputs))
    assert resumed == _rows(backfill.run_backfill(changed, payload, f"{scratch}/clean", day, outputs=outputs))
    # That run is complete, so the next one starts anew.
    again = backfill.run_backfill(log, payload, scratch, day, outputs=outputs)
    assert _rows(again) == _rows(backfill.run_backfill(log, payload, f"{scratch}/first", day, outputs=outputs))


def test_ingest_splits_rows_exactly_once(spark, scratch):
    path = tables.table_path(_folder("odd"), tables.SESSION_LOG)
    raw = ingest.read_raw_log(spark, path)
    good, bad = ingest.accepted_rows(raw), ingest.quarantined_rows(raw)
    assert good.count() + bad.count() == raw.count()
    assert _rows(good.unionByName(bad.drop("reason"))) == _rows(raw)
    reasons = {r.reason for r in bad.select("reason").distinct().collect()}
    assert reasons <= {"empty_session", "bad_stage", "bad_day"}
    ingest.ingest(spark, path, f"{scratch}/log", f"{scratch}/quarantine")
    stored = sink.read_days(spark, f"{scratch}/log", raw.schema)
    assert _rows(stored.select(*raw.columns)) == _rows(good)


def test_ingest_rules_on_made_up_rows(spark):
    rows = [
        ("", "01", "20251001"),
        ("s", " 03", "20251001"),
        ("s", "3", "20251001"),
        ("s", None, "20251001"),
        ("s", "07", "20251001"),
        ("s", "03", "20250231"),
        ("s", "03", "2025101"),
        ("s", "03", "２0251001"),
        ("s", "06", "20251001"),
    ]
    df = spark.createDataFrame(rows, "release_session string, release_status string, bdp_day string")
    got = [r.reason for r in df.withColumn("reason", ingest.rejection_reason()).collect()]
    assert got == ["empty_session", "bad_stage", "bad_stage", "bad_stage", "bad_stage", "bad_day", "bad_day", "bad_day", None]


def test_incremental_refresh_lists_matched_exposure_days(spark):
    log = tables.read_log(spark, _folder())
    got = _rows(backfill.days_to_refresh(log, "20251015"))
    new = [r for r in got if r[2] == "new_day"]
    assert len(new) == 10 and all(r[1] == "20251015" for r in new)
    matched = {(r[0], r[1]) for r in got if r[2] == "session_match"}
    # Brute force: exposure days of sessions with a customer row on the new day.
    cust = {r.release_session for r in log.where("bdp_day = '20251015' and release_status = '01'").collect()}
    days = {r.bdp_day for r in log.where("release_status in ('03', '04')").collect() if r.release_session in cust} - {"20251015"}
    assert matched == {(o, d) for o in backfill.EXPOSURE_REPORTS for d in days}
    assert len(got) == len(set((r[0], r[1]) for r in got))


def test_rebalance_bounds_files_per_day(spark, scratch):
    from adfunnel.plans import primitives

    out = primitives.output_rebalance(spark, _folder(), f"{scratch}/t", files_per_day=3).collect()
    assert out and all(1 <= r.files <= 3 for r in out)
    assert sum(r.rows for r in out) == details.customer_detail(spark, _folder()).count()


def test_ranged_exposure_reports_match_whole_log_matching(spark):
    """Limiting customers to the range's exposed sessions changes no row of the reports."""
    log = tables.read_log(spark, _folder())
    expo = details.exposures(log, "20251010", "20251013")
    full = reports.exposure_cube_of(expo, details.customers(log, YEAR))
    ranged = reports.exposure_cube(spark, _folder(), "20251010", "20251013", as_of_year=YEAR)
    assert _rows(ranged) == _rows(full)
    summary = reports.exposure_summary(spark, _folder(), "20251010", "20251013", as_of_year=YEAR)
    assert _rows(summary) == _rows(reports.exposure_summary_of(expo, details.customers(log, YEAR)))


def test_rebuilt_payload_table_feeds_click_detail(spark, scratch):
    log = tables.read_log(spark, _folder())
    stored = details.store_session_payload(spark, _folder(), scratch)
    assert _rows(stored) == _rows(details.payload_from_log(log))
    from_store = details.clicks(log, tables.read_payload(spark, scratch), YEAR)
    assert _rows(from_store) == _rows(details.clicks(log, details.payload_from_log(log), YEAR))


def test_quarantine_with_unusual_day_text(spark, scratch):
    """Made-up raw rows whose day text needs escaping in a partition path."""
    rows = [
        ("s1", "01", None, None, None, None, None, 1, "2025/10/01"),
        ("s2", "03", None, None, None, None, None, 2, "20251001"),
        ("", "03", None, None, None, None, None, 3, "20251001"),
    ]
    from adfunnel import schema as sch

    path = f"{scratch}/raw"
    spark.createDataFrame(rows, sch.SESSION_LOG).write.parquet(path)
    for _ in range(2):
        ingest.ingest(spark, path, f"{scratch}/log", f"{scratch}/quarantine")
    bad = sink.read_days(spark, f"{scratch}/quarantine", ingest.quarantined_rows(ingest.read_raw_log(spark, path)).schema)
    assert sorted((r.bdp_day, r.reason) for r in bad.collect()) == [("2025/10/01", "bad_day"), ("20251001", "empty_session")]
    good = sink.read_days(spark, f"{scratch}/log", sch.SESSION_LOG)
    assert [r.release_session for r in good.collect()] == ["s2"]
