"""Reach ranking, removal effects, weekly devices and the export for sharing, each against a plain
Python version or its own rules."""

import hashlib
import hmac
import os
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from adfunnel import schema
from adfunnel.plans import acquisition, details, sharing
from adfunnel.sources import tables
from tests.conftest import data_root, sf_dir

FOLDERS = ["sf0.001", "odd"]


def _low(*values):
    return tuple((v is not None, (v or "").encode()) for v in values)


@pytest.mark.parametrize("folder", FOLDERS)
def test_reach_ranking_equals_greedy_choice(spark, folder):
    log = tables.read_log(spark, os.path.join(data_root(), folder))
    reached = defaultdict(set)
    for r in log.where("release_status = '03' and device_num is not null").select("sources", "channels", "device_num").collect():
        reached[r[0], r[1]].add(r[2])
    want, seen, left = [], set(), dict(reached)
    while left:
        pair = min(left, key=lambda p: (-len(left[p] - seen), _low(*p)))
        new = len(left.pop(pair) - seen)
        seen |= reached[pair]
        want.append((len(want) + 1, *pair, len(reached[pair]), new, len(seen)))
    assert [tuple(r) for r in acquisition.incremental_reach_ranking_of(log).orderBy("reach_rank").collect()] == want


def _chance(steps, removed=None):
    """Chance of a conversion from the start, by following the chain until little is left."""
    at, converted = {"start": 1.0}, 0.0
    for _ in range(2000):
        after = defaultdict(float)
        for state, share in at.items():
            total = sum(steps[state].values())
            for to, n in steps[state].items():
                if to == "conversion":
                    converted += share * n / total
                elif to != "loss" and to != removed:
                    after[to] += share * n / total
        at = after
    return converted


@pytest.mark.parametrize("width_ms", [7_000, 3_600_000])
def test_path_steps_and_removal_effects(spark, width_ms):
    # Made-up events: (device, time, stage, source).
    rows = [
        ("a", 1000, "03", "x"), ("a", 1000, "03", None), ("a", 1000, "06", "y"), ("a", 9000, "03", "x"), ("a", 9000, "03", "x"),
        ("b", 500, "06", "x"), ("b", 8000, "03", "y"), ("b", 90000, "03", "x"), ("b", 95000, "06", "x"),
        ("c", 1, "03", "y"), ("c", 2, "03", "y"), ("c", 3, "03", "z"), (None, 4, "03", "x"), ("d", None, "03", "x"),
    ]
    log = spark.createDataFrame(
        [("s", stage, d, "t", source, "ch", '{"user_register":"u"}' if stage == "06" else None, t, "20251001") for d, t, stage, source in rows],
        schema.SESSION_LOG,
    )
    steps, touches, credited = defaultdict(Counter), Counter(), 0
    for device in "abc":
        events = sorted({(t, s == "06", (0, "") if src is None or s == "06" else (1, src)) for d, t, s, src in rows if d == device})
        state = "start"
        for _, converts, source in events:
            steps[state]["conversion" if converts else source] += 1
            credited += converts and state != "start"
            touches[source] += not converts
            state = "start" if converts else source
        if state != "start":
            steps[state]["loss"] += 1
    touches = {s: n for s, n in touches.items() if n}
    whole = _chance(steps)
    effects = {s: 1 - _chance(steps, s) / whole for s in touches}
    timed = log.where("device_num is not null and ct is not null")
    pairs = acquisition.path_steps(
        timed.where("release_status = '03'").select("device_num", "ct", "sources").distinct(),
        timed.where("release_status = '06'").select("device_num", "ct").distinct(),
        width_ms,
    )
    assert pairs.agg(F.sum("steps")).first()[0] == sum(n for to in steps.values() for n in to.values())
    got = {(0, "") if r["sources"] is None else (1, r["sources"]): r for r in acquisition.removal_effect_attribution_of(log).collect()}
    assert {s: r["touches"] for s, r in got.items()} == touches
    for s, effect in effects.items():
        assert got[s]["removal_effect"] == pytest.approx(effect, abs=1e-9)
        assert got[s]["credit"] == pytest.approx(effect / sum(effects.values()) * credited, abs=1e-9)


def test_log_without_events(spark):
    log = tables.read_log(spark, sf_dir("sf0.001")).where("false")
    for job in (acquisition.acquisition_cost_of, acquisition.incremental_reach_ranking_of, acquisition.removal_effect_attribution_of):
        assert job(log).count() == 0


def test_export_withholds_rare_groups(spark):
    customers = details.customers(tables.read_log(spark, os.path.join(data_root(), "odd")), 2025)
    rows = sharing.deidentified_customers_of(customers, b"made up", 3).collect()
    assert len(rows) == customers.count()
    groups = defaultdict(set)
    for r in rows:
        if r["suppressed"]:
            assert r["age_range"] is r["gender"] is r["area_code"] is None
        else:
            groups[r["age_range"], r["gender"], r["area_code"]].add(r["device_token"])
    assert groups and all(len(tokens - {None}) >= 3 for tokens in groups.values())
    assert any(r["suppressed"] for r in rows)
    token = lambda d: None if d is None else hmac.new(b"made up", d.encode(), hashlib.sha256).hexdigest()
    assert Counter(token(r[0]) for r in customers.select("device_num").collect()) == Counter(r["device_token"] for r in rows)
