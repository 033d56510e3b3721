"""Relations that must hold between jobs, checked on the sf0.01 tables."""

import os

from pyspark.sql import functions as F

from adfunnel import schema
from adfunnel.plans import click_through, details, quality, reports, sessions
from adfunnel.sources import tables
from tests.conftest import data_root

YEAR = 2025
G3 = ["sources", "channels", "device_type", "bdp_day"]


def _folder():
    return os.path.join(data_root(), "sf0.01")


def _rows(df, cols):
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=lambda t: tuple((v is None, str(v)) for v in t))


def test_summaries_equal_cubes_at_full_detail(spark):
    log = tables.read_log(spark, _folder())
    cust, expo = details.customers(log, YEAR), details.exposures(log)
    cube = reports.customer_cube_of(cust)
    summary = reports.customer_summary_of(cust)
    assert _rows(cube.where("gid = 7"), G3 + ["user_count", "total_count"]) == _rows(
        summary, G3 + ["user_count", "total_count"]
    )
    assert cube.where("user_count > total_count").count() == 0
    ecube = reports.exposure_cube_of(expo, cust)
    assert _rows(ecube.where("gid = 7"), G3 + ["expl", "rate"]) == _rows(
        reports.exposure_summary_of(expo, cust), G3 + ["expl", "rate"]
    )


def test_registration_counts_agree(spark):
    regs = details.registration_detail(spark, _folder())
    distinct = click_through.registration_distinct_users_of(regs)
    cube = reports.registration_cube_of(regs).where("gid = 0").withColumnRenamed("cnt", "registrations")
    assert _rows(distinct, G3 + ["registrations"]) == _rows(cube, G3 + ["registrations"])
    assert distinct.where("distinct_users > registrations").count() == 0


def test_shares_sum_to_one(spark):
    share = click_through.device_type_share(spark, _folder())
    sums = share.groupBy("bdp_day", "sources").agg(F.sum("share").alias("s")).collect()
    assert sums and all(abs(r.s - 1.0) < 1e-9 for r in sums)


def test_pivot_and_depth_account_for_every_row_and_session(spark):
    log = tables.read_log(spark, _folder())
    pivot = click_through.daily_funnel_pivot_of(log)
    stage_cols = [f"s{c}" for c in schema.STAGE_CODES] + ["other_count"]
    assert pivot.select(sum(F.col(c) for c in stage_cols).alias("n")).agg(F.sum("n")).collect()[0][0] == log.count()
    depth = sessions.session_funnel_depth_of(log)
    assert depth.agg(F.sum("sessions")).collect()[0][0] == log.select("release_session").distinct().count()


def test_dedup_is_idempotent_and_counts_match_the_report(spark):
    log = tables.read_log(spark, _folder())
    once = quality.session_log_dedup_of(log)
    assert once.count() == quality.session_log_dedup_of(once).count()
    report = quality.duplicate_row_report_of(log).agg(F.sum("distinct_rows"), F.sum("total_rows")).collect()[0]
    assert report[0] == once.count() and report[1] == log.count()
