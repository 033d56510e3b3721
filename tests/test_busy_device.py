"""Device jobs on a log in which one device id holds half of all rows."""

import os

import pyarrow.parquet as pq
import pytest

from adfunnel.plans import devices, reference_sql, reports
from adfunnel.sources import tables
from tests.compare import RAW_TABLES, assert_same_rows
from tests.conftest import sf_dir


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    target = tmp_path_factory.mktemp("busy")
    for name in set(RAW_TABLES) - {tables.SESSION_LOG}:
        os.symlink(f"{sf_dir('sf0.001')}/{name}.parquet", target / f"{name}.parquet")
    log = tables.read_log(spark, sf_dir("sf0.001"))
    device = "if(xxhash64(release_session) % 2 = 0, '000000000000000', device_num) as device_num"
    columns = [device if c == "device_num" else c for c in log.columns]
    pq.write_table(log.selectExpr(*columns).toArrow(), target / f"{tables.SESSION_LOG}.parquet")
    return str(target)


@pytest.mark.parametrize(
    "name,job",
    [
        ("customer_cube", lambda s, f: reports.customer_cube(s, f, as_of_year=2025)),
        ("device_sessionization", devices.device_sessionization),
        ("device_profile_history", devices.device_profile_history),
        ("registration_last_touch", devices.registration_last_touch),
    ],
)
def test_results_hold_for_a_busy_device(spark, folder, name, job):
    assert_same_rows(job(spark, folder), reference_sql(name), folder)
