"""Jobs without an exact SQL statement, checked against brute force or their error bounds."""

import os

from pyspark.sql import functions as F

from adfunnel.plans import click_through, details, devices, sessions
from adfunnel.sources import tables
from tests.conftest import data_root


def _folder(name="sf0.01"):
    return os.path.join(data_root(), name)


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda t: tuple((v is None, str(v)) for v in t))


def test_time_buckets_do_not_change_results(spark):
    """The hour buckets only bound task sizes: tiny buckets and one huge bucket agree."""
    folder = _folder("odd")
    log = tables.read_log(spark, folder)
    customers = details.customers(log, 2025)
    for width in (1_000, 60_000, 10**13):
        assert _rows(devices.device_sessionization_of(log, bucket_ms=width)) == _rows(
            devices.device_sessionization_of(log)
        )
        assert _rows(devices.device_profile_history_of(customers, bucket_ms=width)) == _rows(
            devices.device_profile_history_of(customers)
        )
        assert _rows(devices.registration_last_touch_of(log, bucket_ms=width)) == _rows(
            devices.registration_last_touch_of(log)
        )


def _union_find_clusters(nodes, edges):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    members = {}
    for n in nodes:
        members.setdefault(find(n), []).append(n)
    out = {}
    for group in members.values():
        label = min(group)
        for n in group:
            out[n] = (label, len(group))
    return out


def test_identity_clusters_match_union_find(spark):
    for name in ("sf0.01", "odd"):
        log = tables.read_log(spark, _folder(name))
        cust, regs = details.customers(log), details.registrations(log)
        nodes, edges = devices.identity_graph(cust, regs)
        expected = _union_find_clusters(
            [r.node for r in nodes.collect()], [(r.a, r.b) for r in edges.collect()]
        )
        got = {r.node: (r.cluster, r.cluster_size) for r in devices.identity_clusters_of(cust, regs).collect()}
        assert got == expected


def test_identity_clusters_chain_and_star(spark):
    """A long chain and a hub: components found in few rounds, labels are the minimum."""
    chain = [(f"n{i:03d}", f"n{i + 1:03d}") for i in range(60)]
    star = [("h", f"s{i:03d}") for i in range(50)]
    edges = spark.createDataFrame(chain + star + [("x", "x")], "a string, b string")
    nodes = edges.select(F.col("a").alias("node")).unionByName(edges.select(F.col("b").alias("node")))
    from adfunnel.operators.components import component_labels

    got = {r.node: r.cluster for r in component_labels(nodes, edges).collect()}
    assert all(got[f"n{i:03d}"] == "n000" for i in range(61))
    assert got["h"] == "h" and all(got[f"s{i:03d}"] == "h" for i in range(50))
    assert got["x"] == "x"


def test_approx_quantiles_rank_bounds(spark):
    folder = _folder("sf0.01")
    log = tables.read_log(spark, folder)
    durations = sessions.session_durations(log).toPandas()
    got = sessions.approx_session_duration_quantiles_of(log).toPandas()
    for _, row in got.iterrows():
        d = sorted(durations[durations.first_day == row.first_day].duration_ms.tolist())
        n = len(d)
        assert row.sessions == n
        for q, col in ((0.5, "p50_ms"), (0.9, "p90_ms"), (0.99, "p99_ms")):
            ranks = [i + 1 for i, v in enumerate(d) if v == row[col]]
            assert any(abs(r - q * n) <= 0.01 * n + 1 for r in ranks), (row.first_day, col)


def test_approx_top_ads_bounds(spark):
    folder = _folder("sf0.01")
    clicks = details.click_detail(spark, folder)
    got = {(r.bdp_day, r.aid): r.click_count_est for r in click_through.approx_top_ads_of(clicks).collect()}
    per_day = {r.bdp_day: r.n for r in clicks.groupBy("bdp_day").agg(F.count(F.lit(1)).alias("n")).collect()}
    counts = clicks.where(F.col("aid").isNotNull()).groupBy("bdp_day", "aid").count().collect()
    for r in counts:
        n = per_day[r.bdp_day]
        if r["count"] >= 0.01 * n:
            assert (r.bdp_day, r.aid) in got
        if r["count"] < 0.005 * n:
            assert (r.bdp_day, r.aid) not in got
        if (r.bdp_day, r.aid) in got:
            assert abs(got[(r.bdp_day, r.aid)] - r["count"]) <= 0.005 * n


def test_session_sample_is_stable_and_whole(spark):
    folder = _folder("sf0.1")
    log = tables.read_log(spark, folder)
    sample = sessions.session_sample_of(log)
    kept = sample.select("release_session").distinct()
    total = log.select("release_session").distinct().count()
    share = kept.count() / total
    assert 0.008 <= share <= 0.012
    # Every row of a kept session is kept, and a second run keeps the same rows.
    whole = log.join(kept, "release_session")
    assert whole.count() == sample.count()
    assert _rows(sample) == _rows(sessions.session_sample_of(tables.read_log(spark, folder)))


def test_dimension_merges_are_order_free_and_idempotent(spark, scratch):
    log = tables.read_log(spark, _folder("odd"))
    customers = details.customers(log, 2025)
    regs = details.registrations(log)
    days = sorted(r.bdp_day for r in log.select("bdp_day").distinct().collect())
    order = days[5:] + days[:5] + [days[7], days[0]]  # out of order, with two repeats
    for day in order:
        prof = devices.merge_device_profiles(customers.where(F.col("bdp_day") == day), f"{scratch}/p")
        hist = devices.merge_profile_history(customers.where(F.col("bdp_day") == day), f"{scratch}/h")
        accts = devices.merge_registered_users(regs.where(F.col("bdp_day") == day), f"{scratch}/a")
    assert _rows(prof) == _rows(devices.device_profile_upsert_of(customers))
    assert _rows(hist) == _rows(devices.device_profile_history_of(customers))
    assert _rows(accts) == _rows(devices.registered_user_first_seen_of(regs))
