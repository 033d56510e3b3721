"""Hand-sized inputs with known answers: a 14-row log, id-card and age-band cases, day ranges.

All ids, sessions and devices below are made up for the tests; the region codes 99000x are
not real regions.
"""

import pytest
from pyspark.sql import functions as F

from adfunnel import schema
from adfunnel.functions import identity
from adfunnel.functions.bands import age_band_text, register_sql_functions
from adfunnel.functions.days import check_range, days_in_range
from adfunnel.plans import details, reports

YEAR = 2024

PA = '{"idcard":"990001200001010012","area_code":"990001","aid":"a1"}'
PB = '{"idcard":"99000219800101002X","area_code":"990002","aid":"a2"}'
PU = '{"user_register":"u1"}'

LOG = [
    # release_session, release_status, device_num, device_type, sources, channels, exts, ct, bdp_day
    ("s1", "01", "d1", "1", "A", "c", PA, 1, "20240101"),
    ("s1", "03", "d1", "1", "A", "c", None, 2, "20240101"),
    ("s1", "03", "d1", "1", "A", "c", None, 3, "20240101"),
    ("s1", "04", "d1", "1", "A", "c", None, 4, "20240101"),
    ("s1", "06", "d1", "1", "A", "c", PU, 5, "20240101"),
    ("s1", "06", "d1", "1", "A", "c", PU, 6, "20240101"),
    ("s2", "01", "d2", "1", "B", "c", PB, 7, "20240101"),
    ("s2", "01", "d2", "1", "B", "c", PB, 8, "20240101"),
    ("s2", "04", "d2", "1", "B", "c", None, 9, "20240102"),
    ("s2", "06", "d2", "1", "B", "c", "{}", 10, "20240102"),
    ("s3", "01", None, "1", "A", "c", "junk", 11, "20240101"),
    ("s4", "03", "d4", "1", "A", "c", None, 12, "20240101"),
    ("s4", "04", "d4", "1", "A", "c", None, 13, "20240101"),
    ("s5", "02", "d5", "1", "A", "c", None, 14, "20240101"),
]
PAYLOAD = [("s1", PA), ("s2", PB)]


@pytest.fixture()
def golden(spark):
    log = spark.createDataFrame(LOG, schema.SESSION_LOG)
    payload = spark.createDataFrame(PAYLOAD, schema.SESSION_PAYLOAD)
    return log, payload


def _rows(df, *cols):
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=lambda t: tuple(str(v) for v in t))


def test_details(golden):
    log, payload = golden
    cust = details.customers(log, YEAR)
    assert _rows(cust, "release_session", "age", "gender") == [
        ("s1", 24, 1), ("s2", 44, 0), ("s2", 44, 0), ("s3", None, None)
    ]
    assert details.exposures(log).count() == 6
    assert details.clicks(log, payload, YEAR).count() == 2
    regs = details.registrations(log)
    assert _rows(regs, "release_session", "user_id") == [("s1", "u1"), ("s1", "u1"), ("s2", None)]
    assert reports.exposure_customer_join_of(details.exposures(log), cust).count() == 5


def test_reports(golden):
    log, payload = golden
    cust, expo = details.customers(log, YEAR), details.exposures(log)
    m1 = reports.customer_summary_of(cust)
    assert _rows(m1, "sources", "channels", "device_type", "user_count", "total_count", "bdp_day") == [
        ("A", "c", "1", 1, 1, "20240101"), ("B", "c", "1", 1, 2, "20240101")
    ]
    m2 = reports.customer_cube_of(cust)
    assert m2.count() == 180
    total = m2.where("gid = 63").collect()
    assert [(r.user_count, r.total_count) for r in total] == [(2, 3)]
    m3 = reports.exposure_summary_of(expo, cust)
    assert _rows(m3, "sources", "channels", "device_type", "expl", "rate", "bdp_day") == [
        ("A", "c", "1", 2, 0.5, "20240101"), ("B", "c", "1", 0, None, "20240102")
    ]
    m4 = reports.exposure_cube_of(expo, cust)
    assert m4.count() == 128
    assert _rows(m4.where("gid = 63"), "expl", "rate") == [(0, None), (2, 0.5)]
    m5 = reports.click_summary_of(details.clicks(log, payload, YEAR))
    assert _rows(m5, "sources", "channels", "age_range", "aid", "click_count", "bdp_day") == [
        ("A", "c", "2", "a1", 1, "20240101"), ("B", "c", "4", "a2", 1, "20240102")
    ]
    m6 = reports.registration_cube_of(details.registrations(log))
    assert m6.count() == 16
    assert _rows(m6.where("gid = 7"), "cnt", "bdp_day") == [(0, "20240102"), (2, "20240101")]


def test_summary_equals_cube_at_full_detail(golden):
    log, _ = golden
    cust, expo = details.customers(log, YEAR), details.exposures(log)
    g3 = ["sources", "channels", "device_type", "bdp_day"]
    full = reports.customer_cube_of(cust).where("gid = 7").select(*g3, "user_count", "total_count")
    assert _rows(full, *g3, "user_count", "total_count") == _rows(
        reports.customer_summary_of(cust), *g3, "user_count", "total_count"
    )
    full = reports.exposure_cube_of(expo, cust).where("gid = 7")
    assert _rows(full, *g3, "expl", "rate") == _rows(reports.exposure_summary_of(expo, cust), *g3, "expl", "rate")


IDS = [
    ("990001200001010012", 24, 1, 0.0024, 0),
    ("990001200001010021", 24, 0, 0.0024, 1),
    ("99000219800101002X", 44, 0, 0.0044, None),
    ("990001850101001", -6477, None, -0.6477, None),
    ("id:990001200001010012", 24, 1, 0.0024, 0),
    ("bad", None, None, None, None),
    ("", None, None, None, None),
    (None, None, None, None, None),
    ("９９０００１２０００１０１００１２", None, None, None, None),
]


def test_id_card_rules(spark):
    df = spark.createDataFrame([(i[0],) for i in IDS], "idcard string")
    c = F.col("idcard")
    got = df.select(
        identity.id_age(c, YEAR), identity.id_gender(c), identity.id_age_scaled(c, YEAR), identity.id_tail_parity(c)
    ).collect()
    for row, (_, age, gender, scaled, tail) in zip(got, IDS):
        assert row[0] == age and row[1] == gender and row[3] == tail
        assert (row[2] is None and scaled is None) or abs(row[2] - scaled) < 1e-12


BANDS = [
    ("1", "1"), ("17", "1"), ("18", "2"), ("25", "2"), ("+18", "2"), ("018", "2"), ("26", "3"),
    ("35", "3"), ("36", "4"), ("45", "4"), ("46", "5"), ("100", "5"), ("-1", ""), ("0", ""),
    ("101", ""), (None, ""), ("", ""), (" 18", ""), ("18.0", ""), ("0.0024", ""), ("99999999999", ""),
    ("18\n", ""),
]


def test_age_bands_native_and_sql(spark):
    df = spark.createDataFrame([(a,) for a, _ in BANDS], "age string")
    native = [r[0] for r in df.select(age_band_text(F.col("age"))).collect()]
    assert native == [b for _, b in BANDS]
    register_sql_functions(spark)
    df.createOrReplaceTempView("golden_ages")
    via_sql = [r[0] for r in spark.sql("SELECT age_band(age) FROM golden_ages").collect()]
    assert via_sql == [b for _, b in BANDS]
    ints = [r[0] for r in spark.sql("SELECT age_band(24), age_band(101)").collect()[0:1]]
    assert ints == ["2"]
    plan = spark.sql("SELECT age_band(age) FROM golden_ages")._jdf.queryExecution().executedPlan().toString()
    assert "PythonUDF" not in plan and "ScalaUDF" not in plan


def test_day_ranges():
    assert days_in_range("20240101", "20240101") == ["20240101"]
    assert days_in_range("20240101", "20240102") == ["20240101"]
    assert days_in_range("20240228", "20240301") == ["20240228", "20240229"]
    for begin, end in [("20240102", "20240101"), ("20240231", "20240301"), ("2024011", None), ("２0240101", None)]:
        with pytest.raises(ValueError):
            check_range(begin, end)


def test_id_shapes(spark):
    cases = [
        ("99000219800101002X", "valid18"), ("990002198001010021", "valid18"), ("99000219800101002x", "other"),
        ("99000219800101002X\n", "other"), (" 990002198001010021", "other"), ("990001850101001", "valid15"),
        ("990001850101001\n", "other"), ("unknown", "other"), ("", "other"), (None, "missing"),
    ]
    df = spark.createDataFrame([(c,) for c, _ in cases], "idcard string")
    got = [r[0] for r in df.select(identity.idcard_shape(F.col("idcard"))).collect()]
    assert got == [want for _, want in cases]
