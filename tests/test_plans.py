"""Physical plans: filters reach the scan, only needed columns are read, day predicates prune
stored partitions, and no job evaluates Python per row or builds a Cartesian product."""

import os

import pytest
from pyspark.sql import functions as F

from adfunnel import schema
from adfunnel.operators.measures import daily_cube, sums_cube
from adfunnel.plans import details, quality, reports, sessions
from adfunnel.sources import sink, tables
from tests.conftest import data_root

def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _folder():
    return os.path.join(data_root(), "sf0.01")


def test_stage_filter_and_columns_reach_the_scan(spark):
    spark.conf.set("spark.sql.maxMetadataStringLength", "1000")
    try:
        plan = _plan(reports.customer_summary(spark, _folder(), as_of_year=2025))
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    assert "PushedFilters: [IsNotNull(release_status), EqualTo(release_status,01)]" in plan
    # Only the columns the report needs are read; no payload field is needed, so no JSON either.
    assert "ReadSchema: struct<release_status:string,device_num:string,device_type:string,sources:string,channels:string,bdp_day:string>" in plan


def test_day_range_prunes_stored_partitions(spark, scratch):
    df = details.exposure_detail(spark, _folder())
    sink.write_days(df, f"{scratch}/t")
    stored = sink.read_days(spark, f"{scratch}/t", df.schema)
    from adfunnel.operators.funnel import for_days

    plan = _plan(for_days(stored, "20251003", "20251005"))
    assert "PartitionFilters: [isnotnull(bdp_day" in plan
    assert "20251003" in plan and "20251005" in plan


def test_channel_map_is_broadcast_by_its_size(spark):
    assert "BroadcastHashJoin" in _plan(quality.source_channel_validation(spark, _folder()))


@pytest.mark.parametrize("job", [quality.duplicate_row_report_of, quality.session_log_dedup_of])
def test_rows_are_dealt_out_before_copies_are_sought(spark, job):
    """Else a task that reads a large file holds nearly all of its rows."""
    plan = _plan(job(spark.createDataFrame([], schema.SESSION_LOG)))
    assert "Aggregate" not in plan[plan.rindex("Exchange hashpartitioning(release_session"):]


def test_cube_cells_stay_where_their_rows_lie(spark):
    rows = [("1", "a", "x", 1), ("1", "a", "y", 2), ("1", None, "x", 3), ("1", None, None, 4), ("2", "b", "x", 5)]
    rows = spark.createDataFrame(rows, "bdp_day string, source string, area string, n long")
    cube = sums_cube(rows, ["source", "area"], ["n"], wide="area")
    want = daily_cube(rows, ["source", "area"], [F.sum("n").alias("n")])
    assert sorted(map(str, cube.select(want.columns).collect())) == sorted(map(str, want.collect()))
    plan = _plan(sums_cube(rows, ["source", "area"], ["n"], wide="area"))
    assert "Exchange" not in plan[: plan.index("Generate")]
