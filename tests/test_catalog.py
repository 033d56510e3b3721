"""Catalog tables as input and output: days replaced without a gap, columns stored by name."""

import os
import re
import uuid

import pytest
from pyspark.sql import functions as F

from adfunnel.functions.days import event_day
from adfunnel.plans import backfill, reports
from adfunnel.sources import sink, tables
from tests.conftest import sf_dir


@pytest.fixture()
def database(spark, scratch):
    name = f"funnel_{uuid.uuid4().hex[:8]}"
    spark.sql(f"CREATE DATABASE {name} LOCATION '{scratch}/{name}'")
    yield f"catalog:{name}"
    spark.sql(f"DROP DATABASE {name} CASCADE")


def _days(spark, *rows):
    return spark.createDataFrame(list(rows), "device string, n long, bdp_day string")


def _stored(spark, target, schema):
    return sorted(tuple(r) for r in sink.read_days(spark, target, schema).select("device", "n", "bdp_day").collect())


@pytest.mark.parametrize("kind", ["folder", "catalog"])
def test_days_are_replaced_emptied_and_appended_by_name(spark, scratch, database, kind):
    target = f"{scratch}/t" if kind == "folder" else f"{database}.t"
    first = _days(spark, ("a", 1, "20251001"), ("b", 2, "20251002"), ("c", 3, "20251003"))
    sink.write_days(first, target)
    changed = _days(spark, ("d", 4, "20251002")).select("n", "bdp_day", "device")
    assert sink.write_days(changed, target, ["20251002", "20251003", "20251004"]) == ["20251002"]
    assert _stored(spark, target, first.schema) == [("a", 1, "20251001"), ("d", 4, "20251002")]
    sink.append_rows(changed, target)
    sink.append_rows(_days(spark, ("e", 5, "20251003")), target)
    want = [("a", 1, "20251001"), ("d", 4, "20251002"), ("d", 4, "20251002"), ("e", 5, "20251003")]
    assert _stored(spark, target, first.schema) == want


def test_stop_while_publishing_leaves_every_day_whole(spark, database, monkeypatch):
    target = f"{database}.t"
    old = _days(spark, *[(f"old{i}", i, d) for i in range(5) for d in ("20251001", "20251002")])
    new = _days(spark, *[(f"new{i}", i, d) for i in range(5) for d in ("20251001", "20251002")])
    sink.write_days(old, target)
    real, seen = sink.point_day, []

    def stopping(spark, table, day, location, known):
        seen.append(_stored(spark, target, old.schema))
        if day == "20251002":
            raise RuntimeError("stopped")
        real(spark, table, day, location, known)

    monkeypatch.setattr(sink, "point_day", stopping)
    with pytest.raises(RuntimeError):
        sink.write_days(new, target, ["20251001", "20251002"])
    before, halfway = seen
    assert before == sorted(tuple(r) for r in old.collect())
    mixed = new.where("bdp_day = '20251001'").union(old.where("bdp_day = '20251002'"))
    assert halfway == _stored(spark, target, old.schema) == sorted(tuple(r) for r in mixed.collect())


@pytest.mark.parametrize("day", ["2025/1", "a b%", None])
def test_days_that_are_unsafe_in_a_path_are_named(spark, database, day):
    rows = spark.createDataFrame([(1, "20250101"), (2, day)], "a int, bdp_day string")
    with pytest.raises(ValueError, match=re.escape(f"[{day!r}]")):
        sink.write_days(rows, f"{database}.unsafe")


def test_days_are_found_without_reading_rows(spark, scratch):
    rows = spark.createDataFrame([(1, "20250101"), (2, "2025/1"), (3, "a b%"), (4, None), (5, "")], "a int, bdp_day string")
    rows.write.partitionBy("bdp_day").parquet(f"{scratch}/days")
    rows.limit(0).write.partitionBy("bdp_day").parquet(f"{scratch}/none")
    assert sink.written_days(spark, f"{scratch}/days") == {"20250101", "2025/1", "a b%", None}
    assert sink.written_days(spark, f"{scratch}/none") == set()


def test_column_that_the_table_lacks_raises(spark, database):
    rows = _days(spark, ("a", 1, "20251001"))
    sink.write_days(rows, f"{database}.t")
    with pytest.raises(ValueError):
        sink.write_days(rows.withColumn("extra", F.lit(1)), f"{database}.t")


def test_jobs_read_and_backfill_catalog_tables(spark, database):
    folder = sf_dir("sf0.001")
    sink.write_days(tables.read_log(spark, folder), tables.table_path(database, tables.SESSION_LOG))
    tables.read_payload(spark, folder).write.saveAsTable(f"{database.removeprefix(tables.CATALOG)}.session_payload")
    rows = lambda df: sorted(map(str, df.collect()))
    want = reports.customer_summary(spark, folder, as_of_year=2025)
    assert rows(reports.customer_summary(spark, database, as_of_year=2025)) == rows(want)

    outputs = ["customer_detail", "customer_summary"]
    backfill.funnel_backfill(spark, database, database, outputs=outputs, as_of_year=2025)
    stored = sink.read_days(spark, f"{database}.customer_summary", want.schema)
    assert rows(stored.select(want.columns)) == rows(want)

    # A later run of the report alone reads the stored detail, which has lost a day since.
    sink.write_days(tables.read_log(spark, folder).limit(0).select("bdp_day"), f"{database}.customer_detail", ["20251001"])
    log, payload = tables.read_log(spark, database), tables.read_payload(spark, database)
    counts = backfill.run_backfill(
        log, payload, database, "20251001", "20251003", ["customer_summary"], 2025, stored_details=True
    )
    by_day = {r["bdp_day"]: r["row_count"] for r in counts.collect()}
    assert by_day["20251001"] == 0 and by_day["20251002"] > 0


def test_writer_tasks_grow_with_a_day(spark, scratch):
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "64k")
    try:
        for rows in (1_000, 200_000):
            day = spark.range(rows).select(F.sha2(F.col("id").cast("string"), 256).alias("x"), F.lit("20251001").alias("bdp_day"))
            sink.write_days(day, f"{scratch}/{rows}")
        files = [len(sink.day_files(spark, f"{scratch}/{rows}", ["20251001"])) for rows in (1_000, 200_000)]
    finally:
        spark.conf.unset("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    assert files[0] == 1 and files[1] > 4


def test_rows_that_lie_by_day_are_written_in_place(spark, scratch, database):
    rows = spark.range(0, 100, 1, 4).select("id", F.when(F.col("id") < 50, "20251001").otherwise("20251002").alias("bdp_day"))
    sink.write_days(rows, f"{scratch}/t", files_per_day=0)
    assert [len(sink.day_files(spark, f"{scratch}/t", [day])) for day in ("20251001", "20251002")] == [2, 2]
    sink.write_days(rows, f"{database}.t", files_per_day=0)
    table = spark.table(f"{database}.t".removeprefix(tables.CATALOG))
    assert sorted(map(tuple, table.collect())) == sorted(map(tuple, rows.collect()))


def test_event_day_of_times_in_other_units(spark):
    times = spark.createDataFrame([(1759276800000,), (1759276800,), (1759276800000000,), (1759276800000000000,), (None,)], "ct long")
    assert [r[0] for r in times.select(event_day(F.col("ct"))).collect()] == ["20251001", "19700121", None, None, None]
