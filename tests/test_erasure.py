"""Erasing people from a stored warehouse; the log is made up for the test."""

import uuid

import pytest

from adfunnel.plans import backfill, erasure
from adfunnel.sources import sink, tables

LOG = "release_session string, release_status string, device_num string, device_type string, sources string, channels string, exts string, ct long, bdp_day string"
OUTPUTS = ("customer_detail", "registration_detail", "exposure_summary")


def row(session, stage, device, day, user=None):
    exts = '{"user_register": "%s"}' % user if user else '{"idcard": "110101199001011234"}' if stage == "01" else None
    return session, stage, device, "1", "a", "c", exts, 1_700_000_000_000, day


ROWS = [
    row("s1", "01", "own", "20250101"),
    row("s1", "03", "other", "20250102"),  # another device, but a session of an erased one
    row("s2", "06", "own", "20250102", "asked"),
    row("s3", "06", "family", "20250103", "asked"),
    row("s4", "06", "family", "20250103", "stays"),
    row("s5", "01", "family", "20250103"),
    row("000", "01", "own", "20250103"),  # shared ids: only the person's own rows go
    row("000", "01", "far", "20250103"),
    row("000", "03", "far", "20250105"),
    row("", "06", "", "20250103", "asked"),
    row("", "06", None, "20250103", "stays"),
    row("s6", "03", None, "20250104"),
    row("s6", "03", "", "20250104"),
]


@pytest.fixture()
def database(spark, scratch):
    name = f"erasure_{uuid.uuid4().hex[:8]}"
    spark.sql(f"CREATE DATABASE {name} LOCATION '{scratch}/{name}'")
    spark.createDataFrame(ROWS, LOG).write.parquet(f"{scratch}/release_session_log.parquet")
    payloads = [(s, "{}") for s in ("s1", "s1", "s4", "000", "")]
    spark.createDataFrame(payloads, "release_session string, exts string").write.parquet(f"{scratch}/session_payload.parquet")
    erasure.load(spark, str(scratch), f"catalog:{name}")
    yield f"catalog:{name}"
    spark.sql(f"DROP DATABASE {name} CASCADE")


def account(result):
    return {(r.table_name[:15], r.bdp_day): (r.rows_before, r.rows_erased) for r in result.collect()}


def contents(spark, database, name):
    return sorted(map(str, spark.table(tables.member(database, name).removeprefix("catalog:")).collect()))


WANTED = {
    ("release_session", "20250101"): (1, 1),
    ("release_session", "20250102"): (2, 2),
    ("release_session", "20250103"): (8 - 1, 3),
    ("release_session", "20250104"): (2, 0),
    ("release_session", "20250105"): (1, 0),
    ("session_payload", None): (5, 2),
}


def test_rows_are_counted_before_they_are_kept(spark, database, monkeypatch):
    """What is kept of the log's rows must not grow with them."""
    kept, stored = {}, erasure.stored
    monkeypatch.setattr(erasure, "stored", lambda df, purpose: kept.setdefault(purpose, stored(df, purpose)))
    log = tables.read_log(spark, database)
    sink.append_rows(log, tables.member(database, tables.SESSION_LOG))
    spark.catalog.refreshTable(tables.member(database, tables.SESSION_LOG).removeprefix("catalog:"))
    found = account(erasure.erase_accounts(spark, database, spark.createDataFrame([("asked",)], "user_id string"), OUTPUTS, 2025))
    assert found == {k: (a * 2, b * 2) if k[1] else (a, b) for k, (a, b) in WANTED.items()}
    assert kept["erased-rows"].count() <= len(ROWS)


def test_people_are_erased_from_log_payloads_and_outputs(spark, scratch, database):
    log, payload = tables.read_log(spark, database), tables.read_payload(spark, database)
    backfill.run_backfill(log, payload, database, "20250101", "20250106", OUTPUTS, 2025, resume=False)
    asked = spark.createDataFrame([("asked",), ("",), (None,), ("unknown",)], "user_id string")
    assert account(erasure.erase_accounts(spark, database, asked, OUTPUTS, 2025)) == WANTED
    left = {(r.release_session, r.device_num) for r in tables.read_log(spark, database).collect()}
    assert left == {("s4", "family"), ("s5", "family"), ("000", "far"), ("", None), ("s6", None), ("s6", "")}

    rebuilt = f"{database}_rebuilt"
    spark.sql(f"CREATE DATABASE {rebuilt.removeprefix('catalog:')} LOCATION '{scratch}/rebuilt'")
    log, payload = tables.read_log(spark, database), tables.read_payload(spark, database)
    backfill.run_backfill(log, payload, rebuilt, "20250101", "20250106", OUTPUTS, 2025, resume=False)
    assert all(contents(spark, database, o) == contents(spark, rebuilt, o) for o in OUTPUTS)
    spark.sql(f"DROP DATABASE {rebuilt.removeprefix('catalog:')} CASCADE")

    again = account(erasure.erase_accounts(spark, database, asked, OUTPUTS, 2025))
    assert all(erased == 0 for _, erased in again.values())
    unused = {r.path.split("bdp_day=")[1][:8] for r in erasure.replaced_files(spark, tables.member(database, tables.SESSION_LOG)).collect()}
    assert unused == {"20250101", "20250102", "20250103"}


def test_a_stopped_run_is_repeated(spark, database, monkeypatch):
    """The registrations are gone after the stop, but not yet the rows of the same device."""
    real = sink.point_day

    def stopping(spark, table, day, location, known):
        real(spark, table, day, location, known)
        if day == "20250102":
            raise RuntimeError("stopped")

    asked = spark.createDataFrame([("asked",)], "user_id string")
    monkeypatch.setattr(sink, "point_day", stopping)
    with pytest.raises(RuntimeError, match="stopped"):
        erasure.erase_accounts(spark, database, asked, OUTPUTS, 2025)
    monkeypatch.setattr(sink, "point_day", real)
    erasure.erase_accounts(spark, database, asked, OUTPUTS, 2025)
    assert {r.device_num for r in tables.read_log(spark, database).collect()} == {"family", "far", None, ""}


def test_consecutive_days_form_one_range():
    assert erasure.day_ranges(["20241231", "20250101", "20250103"]) == [("20241231", "20250102"), ("20250103", "20250104")]
    assert erasure.day_ranges([]) == []
