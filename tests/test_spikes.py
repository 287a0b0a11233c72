"""Surge rule on consecutive intervals, including a gap."""

import datetime as dt


def _arrivals(spark, counts):
    base = dt.datetime(2015, 12, 1, 8, 0, tzinfo=dt.timezone.utc)
    rows = []
    for k, n in enumerate(counts):
        rows += [("z", base + dt.timedelta(minutes=10 * k, seconds=s)) for s in range(n)]
    return spark.createDataFrame(rows, "zone string, dropoff_ts timestamp")


def test_surge_summary_ties_and_quiet_zones(spark):
    from geotally.plans.archive import surge_summary

    t = lambda h: dt.datetime(2015, 12, 1, h, 0, tzinfo=dt.timezone.utc)
    alerts = spark.createDataFrame(
        [("a", t(9), 4, 12), ("a", t(7), 0, 12), ("a", t(8), 5, 11), ("b", t(5), 1, 30)],
        "zone string, window_end timestamp, prev_count bigint, arrivals bigint")
    zones = spark.createDataFrame([("a",), ("b",), ("quiet",)], "zone string")
    got = {r["zone"]: r for r in surge_summary(alerts, zones).collect()}
    assert set(got) == {"a", "b", "quiet"}
    assert got["a"]["alert_count"] == 3
    # Two intervals share the peak of 12; the earlier one is reported.
    assert (got["a"]["peak_arrivals"], got["a"]["peak_prev_count"]) == (12, 0)
    assert got["a"]["peak_window_end"].hour == 7
    assert (got["a"]["first_alert_end"].hour, got["a"]["last_alert_end"].hour) == (7, 9)
    assert got["b"]["alert_count"] == 1 and got["b"]["peak_arrivals"] == 30
    assert got["quiet"]["alert_count"] == 0 and got["quiet"]["peak_arrivals"] is None


def test_exclusive_running_max_matches_brute_force(spark):
    import random

    from geotally.operators.lateness import exclusive_running_max

    rnd = random.Random(7)
    # Tied first keys, null values and a leading run of nulls.
    rows = [(k // 3, f"f{k:03d}", None if k < 4 or rnd.random() < 0.2 else rnd.randint(0, 1000))
            for k in range(120)]
    rnd.shuffle(rows)
    df = spark.createDataFrame(rows, "t int, name string, v int")
    got = {r["name"]: r["seen"] for r in
           exclusive_running_max(spark, df, ["t", "name"], "v", "seen", partitions=7).collect()}
    best, want = None, {}
    for t, name, v in sorted(rows):
        want[name] = best
        if v is not None:
            best = v if best is None else max(best, v)
    assert got == want


def test_keyed_running_max_restarts_per_key(spark):
    import random

    from geotally.operators.lateness import exclusive_running_max

    rnd = random.Random(11)
    # One key holds most rows; the others are small, and some values are null.
    rows = [(rnd.choice(["hot"] * 6 + ["b", "c"]), k // 2, f"f{k:03d}",
             None if rnd.random() < 0.15 else rnd.randint(0, 500)) for k in range(150)]
    df = spark.createDataFrame(rows, "key string, t int, name string, v int")
    got = {r["name"]: r["seen"] for r in
           exclusive_running_max(spark, df, ["t", "name"], "v", "seen", by=["key"], partitions=6).collect()}
    want, best = {}, {}
    for key, t, name, v in sorted(rows, key=lambda r: (r[0], r[1], r[2])):
        want[name] = best.get(key)
        if v is not None:
            best[key] = v if best.get(key) is None else max(best[key], v)
    assert got == want
