"""Reports kept in storage: corrected reports, audiences of periods, and shifts in volume."""

import random
import re

import pytest
from pyspark.sql import functions as F

from adfunnel.plans import cube_storage, details, frequency, period_audience, quality, reports, restatement, volume_shifts
from adfunnel.sources import tables
from tests.conftest import sf_dir


def report_rows(store):
    return sorted(map(str, store.report().collect()))


def made_up_log(spark):
    """Sessions with customer rows and deliveries on several days; replayed rows stand twice."""
    dice = random.Random(1)
    rows = []
    for i in range(60):
        for stage in dice.choices(["01", "03", "04"], k=5):
            row = (f"s{i % 25}", stage, f"d{i % 9}", "1", dice.choice(["a", None]), "c", None, 1000 + i, f"2025010{dice.randint(1, 4)}")
            rows += [row] * dice.choice([1, 1, 1, 2])
    return spark.createDataFrame(rows, "release_session string, release_status string, device_num string, device_type string, sources string, channels string, exts string, ct long, bdp_day string")


def test_corrected_report_equals_a_full_rebuild_in_any_order(spark, scratch):
    log = made_up_log(spark)
    corrected = quality.session_log_dedup_of(log)
    facts = restatement.session_facts(corrected)
    rebuilt = restatement.Restatement(spark, f"{scratch}/rebuilt")
    rebuilt.publish(corrected)
    days = restatement.changed_days(log, corrected)
    assert days and restatement.changed_days(log, log.orderBy(F.rand(1))) == []
    for name, order in {"forward": days, "backward": days[::-1]}.items():
        store = restatement.Restatement(spark, f"{scratch}/{name}")
        store.publish(log)
        files = {(r.bdp_day, r.file) for r in store.report().select("bdp_day", F.input_file_name().alias("file")).distinct().collect()}
        moved = set()
        for day in order:
            moved |= set(store.correct_day(day, facts))
            assert store.correct_day(day, facts) == []
        assert report_rows(store) == report_rows(rebuilt)
        after = {(r.bdp_day, r.file) for r in store.report().select("bdp_day", F.input_file_name().alias("file")).distinct().collect()}
        assert {d for d, _ in files - after} == moved


def test_a_stopped_correction_is_repeated_and_reads_the_facts_a_fixed_number_of_times(spark, scratch, monkeypatch):
    log = made_up_log(spark)
    corrected = quality.session_log_dedup_of(log)
    facts, days = restatement.session_facts(corrected), restatement.changed_days(log, corrected)
    rebuilt = restatement.Restatement(spark, f"{scratch}/rebuilt")
    rebuilt.publish(corrected)
    write, keep = restatement.sink.write_days, restatement.stored
    reads, writes = [], []

    def stop_at_the_third(*args):
        writes.append(args)
        if len(writes) == 3:
            raise InterruptedError
        return write(*args)

    store = restatement.Restatement(spark, f"{scratch}/stopped")
    store.publish(log)
    monkeypatch.setattr(restatement, "stored", lambda df, purpose: reads.append(purpose) or keep(df, purpose))
    with monkeypatch.context() as stopping:
        stopping.setattr(restatement.sink, "write_days", stop_at_the_third)
        with pytest.raises(InterruptedError):
            store.correct_days(days, facts)
    store.correct_days(days[::-1], facts)
    assert report_rows(store) == report_rows(rebuilt)
    assert len(days) == 4 and len(reads) == 2 * 3
    assert store.correct_days(days, facts) == {day: [] for day in days}


def test_a_log_day_that_is_gone_leaves_the_report(spark, scratch):
    log = made_up_log(spark)
    store = restatement.Restatement(spark, f"{scratch}/kept")
    store.publish(log)
    kept = log.where("bdp_day <> '20250102'")
    store.correct_day("20250102", restatement.session_facts(kept))
    rebuilt = restatement.Restatement(spark, f"{scratch}/rebuilt")
    rebuilt.publish(kept)
    assert report_rows(store) == report_rows(rebuilt)


def test_rebuilt_day_replaces_only_its_own_audience(spark, scratch):
    customers = details.customers(tables.read_log(spark, sf_dir("sf0.001")), 2025)
    target = f"{scratch}/audience"
    period_audience.store_daily_audience(customers, target)
    day = "20251008"
    period_audience.store_daily_audience(customers.where(F.col("bdp_day") == day).limit(0), target, [day])
    rest = customers.where(F.col("bdp_day") != day)
    month = period_audience.period_audience(spark, target).where("period = 'month' and gid = 63").first()
    assert (month.user_count, month.total_count) == (rest.select("device_num").distinct().where("device_num is not null").count(), rest.where("device_num is not null").count())
    # One day's range gives that day's cube.
    one = period_audience.period_audience(spark, target, "20251009").where("period = 'week'").select(*reports.G6, "user_count", "total_count", "gid")
    cube = reports.customer_cube_of(rest.where("bdp_day = '20251009'")).drop("bdp_day")
    assert one.exceptAll(cube.select(one.columns)).count() == 0 and one.count() == cube.count()


@pytest.mark.parametrize("areas", ["xyz", ["x", None]])
@pytest.mark.parametrize("many", [1, 3, 64])
def test_devices_count_once_in_every_group_however_many_groups_they_have(spark, monkeypatch, many, areas):
    monkeypatch.setattr(reports, "MANY_GROUPS", many)
    dice = random.Random(5)
    keys = {(dice.choice(["d1", "d1", "d2", "d3", None]), dice.choice("ab"), dice.choice(["c", None]), "1", None, dice.choice([0, 1]), dice.choice(areas)) for _ in range(25)}
    keys.add(("d4", "a", "c", "1", None, 0, "x"))
    rows = [("20250101", *group, device, 2 if device else 0) for device, *group in keys]
    want = {}
    for day, *group, device, n in rows:
        for gid in range(64):
            key = (gid, *(None if gid >> (5 - i) & 1 else value for i, value in enumerate(group)))
            devices, total = want.get(key, (set(), 0))
            want[key] = (devices | ({device} - {None}), total + n)
    cube = reports.audience_cube(spark.createDataFrame(rows, period_audience.AUDIENCE))
    got = {(r.gid, *(r[c] for c in reports.G6)): (r.user_count, r.total_count) for r in cube.collect()}
    assert got == {k: (len(devices), total) for k, (devices, total) in want.items()}


def test_audience_cube_counts_groups_of_devices_without_a_join(spark):
    rows = [("20250101", "a", "c", "1", "2", 0, area, "d1", 1) for area in "xy"]
    cube = reports.audience_cube(spark.createDataFrame(rows, period_audience.AUDIENCE))
    assert "Join" not in cube._jdf.queryExecution().executedPlan().toString()


def test_devices_move_before_they_are_multiplied_by_the_sets(spark):
    """Nothing above the groups of a device and area may move them: they are up to 32 times its rows."""
    rows = [("20250101", source, "c", "1", "2", 0, "x", "d1", 1) for source in "ab"]
    cube = reports.audience_cube(spark.createDataFrame(rows, period_audience.AUDIENCE))
    plan = cube._jdf.queryExecution().executedPlan().toString().split("\n")
    depth = lambda line: re.search(r"[A-Z]", line).start()
    at = next(i for i, line in enumerate(plan) if "explode(array_distinct" in line)
    above, level = [], depth(plan[at])
    for line in reversed(plan[:at]):
        if re.search("[A-Z]", line) and depth(line) < level:
            above, level = [*above, line], depth(line)
    assert above and not any("Exchange" in line for line in above)


def test_every_part_of_the_cube_is_answered_from_stored_ones(spark, scratch):
    log = tables.read_log(spark, sf_dir("sf0.001"))
    store = cube_storage.StoredCube(spark, f"{scratch}/cube")
    exposures, customers = reports.matched_inputs(log, as_of_year=2025)
    rows = store.build(exposures, customers)
    kept = cube_storage.chosen_parts(rows)
    assert 0 in kept and len(kept) > 1
    assert sum(rows[k] for k in kept - {0}) <= rows[0]
    answers = cube_storage.sources_of(rows, kept)
    cube = reports.exposure_cube_of(exposures, customers).persist()
    assert {r.gid: r["count"] for r in cube.groupBy("gid").count().collect()} == rows
    for gid in (0, 1, 7, 21, 38, 56, 62, 63):
        part = store.part(gid, answers[gid])
        assert sorted(map(str, part.collect())) == sorted(map(str, cube.where(f"gid = {gid}").collect()))
    assert store.part(63, answers[63], "20251003", "20251005").count() == 2


def test_parts_are_chosen_by_what_they_save():
    # Made-up sizes of a cube over two dimensions: the finest part, one without each, and the total.
    assert cube_storage.chosen_parts({0: 100, 1: 60, 2: 30, 3: 1}) == {0, 2, 1, 3}
    assert cube_storage.chosen_parts({0: 100, 1: 90, 2: 80, 3: 1}) == {0, 3, 2}
    assert cube_storage.chosen_parts({0: 0, 1: 0, 2: 0, 3: 0}) == {0}
    assert cube_storage.sources_of({0: 5, 1: 5, 2: 9, 3: 1}, {0, 1}) == {0: 0, 1: 1, 2: 0, 3: 0}


def test_cap_curve_is_the_same_for_any_slices(spark):
    log = quality.session_log_dedup_of(tables.read_log(spark, sf_dir("sf0.001"))).persist()
    # One device for all, so that a day's exposures fill many slices.
    log = log.withColumn("device_num", F.lit("d"))
    curves = [sorted(map(tuple, frequency.frequency_cap_curve_of(log, *slices).collect())) for slices in ((600_000, 100_000), (7_000_000, 3), (10**15, 10**9))]
    assert curves[0] == curves[1] == curves[2]
    assert [r[0] for r in curves[0]] == list(range(1, len(curves[0]) + 1)) and curves[0][-1][2] == curves[0][-1][4] == 0


def stretches_by_pairs(values):
    """The same cuts from counting every pair of days."""
    n, best = len(values), (0, 0)
    for cut in range(1, n):
        balance = sum((b > a) - (b < a) for a in values[:cut] for b in values[cut:])
        if abs(balance) > best[0]:
            best = (abs(balance), cut)
    size, cut = best
    if cut and 2 * 2.718281828459045 ** (-6 * size**2 / (n**3 + n**2)) < 0.01:
        return stretches_by_pairs(values[:cut]) + [(a + cut, b + cut) for a, b in stretches_by_pairs(values[cut:])]
    return [(0, n - 1)]


def test_planted_shifts_are_found_and_steady_series_stay_whole():
    dice = random.Random(3)
    steady = [100 + dice.randint(-9, 9) for _ in range(30)]
    fallen = [v - 60 * (i >= 18) for i, v in enumerate(steady)]
    assert volume_shifts.steady_stretches(steady) == [(0, 29)]
    assert volume_shifts.steady_stretches(fallen) == [(0, 17), (18, 29)]
    for seed in range(60):
        dice = random.Random(seed)
        series = [dice.choice([0, 3, 9]) * dice.choice([0, 1]) + (20 * (i > 25)) - 15 * (i > 40) for i in range(dice.choice([1, 2, 30, 60]))]
        assert volume_shifts.steady_stretches(series) == stretches_by_pairs(series)


def test_volume_stretches_cover_every_day_once(spark):
    log = tables.read_log(spark, sf_dir("sf0.001"))
    found = volume_shifts.stage_volume_shifts_of(log).collect()
    total = sum(round(r.mean_rows * (int(r.end_day) - int(r.start_day) + 1)) for r in found)
    assert total == log.count()
    assert sum(r.start_day == "20251001" for r in found) == log.select(*volume_shifts.SERIES).distinct().count()
