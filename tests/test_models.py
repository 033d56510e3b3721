"""Modelling jobs: propensity quality, segment rules and the forecast's least-squares line."""

import os

import numpy as np
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from adfunnel import schema
from adfunnel.plans import details, models, segments
from adfunnel.sources import tables
from tests.conftest import data_root


def test_click_propensity_quality(spark):
    log = tables.read_log(spark, os.path.join(data_root(), "sf0.1"))
    scored = models.click_propensity_of(log)
    examples = models.click_examples(log)
    joined = scored.join(examples.select("release_session", "label", "first_day"), "release_session")
    assert joined.where(F.col("first_day") < models.SPLIT_DAY).count() == 0
    n = joined.count()
    assert n == scored.count() >= 5000
    auc = BinaryClassificationEvaluator(rawPredictionCol="p_click", labelCol="label").evaluate(joined)
    assert auc >= 0.60
    mean_p, share = joined.agg(F.avg("p_click"), F.avg("label")).collect()[0]
    assert abs(mean_p - share) <= 0.25 * share
    assert joined.where((F.col("p_click") < 0) | (F.col("p_click") > 1)).count() == 0


def test_scoring_reads_stored_examples(spark):
    """The log is turned into examples once, not again for each pass of training and scoring."""
    rows = []
    for i in range(40):  # made up for the test
        day = "20251020" if i % 4 else "20251025"
        stages = ("01", "03", "04") if i % 3 else ("01", "03")
        rows += [(f"s{i}", stage, f"d{i}", str(i % 2), "a", "c", None, 1_760_000_000_000 + i, day) for stage in stages]
    scored = models.click_propensity_of(spark.createDataFrame(rows, schema.SESSION_LOG))
    assert "Exchange" not in scored._jdf.queryExecution().executedPlan().toString()
    assert {r.release_session for r in scored.collect()} == {f"s{i}" for i in range(0, 40, 4)}


def test_segments_follow_rules(spark):
    log = tables.read_log(spark, os.path.join(data_root(), "odd"))
    seg = segments.audience_segments_of(log).toPandas()
    assert seg.device_num.is_unique
    assert seg.device_num.notna().all()
    for r in seg.itertuples():
        if r.sessions > r.active_days * 20:
            assert r.segment == "suspect"
        elif r.registrations > 0:
            assert r.segment == "converter"
        elif r.clicks > 0:
            assert r.segment == "clicker"
        elif r.exposures > 0:
            assert r.segment == "viewer"
    # The emulator id is flagged.
    assert seg[seg.device_num == "000000000000000"].segment.tolist() == ["suspect"]


def test_forecast_matches_numpy_line(spark):
    regs = details.registration_detail(spark, os.path.join(data_root(), "sf0.01"))
    got = segments.registration_forecast_of(regs).toPandas()
    daily = regs.groupBy("sources", "channels", "bdp_day").agg(F.count("user_id").alias("y")).toPandas()
    days = sorted(daily.bdp_day.unique())
    last = np.datetime64(f"{days[-1][:4]}-{days[-1][4:6]}-{days[-1][6:]}")
    window = [str(last - np.timedelta64(27 - i, "D")).replace("-", "") for i in range(28)]
    key = got.groupby(["sources", "channels"], dropna=False)
    assert all(len(g) == 7 for _, g in key)
    sample = daily[daily.sources.notna() & daily.channels.notna()].groupby(["sources", "channels"]).size().index[:5]
    for src, ch in sample:
        ys = [int(daily[(daily.sources == src) & (daily.channels == ch) & (daily.bdp_day == d)].y.sum()) for d in window]
        b, a = np.polyfit(np.arange(28), ys, 1)
        fc = got[(got.sources == src) & (got.channels == ch)].sort_values("bdp_day").forecast.tolist()
        want = [max(0.0, a + b * (27 + s)) for s in range(1, 8)]
        assert np.allclose(fc, want, atol=1e-9)
