"""Operators on small rows built here, checked against plain-Python
versions of the same rule. The rows include NULLs, repeated rows, repeated
keys and one hot key holding most rows."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from millrace.operators import changes, governance, hierarchy, windows
from millrace.sources import extracts


def _rows(df):
    return [r.asDict() for r in df.collect()]


def test_latest_per_key_picks_newest_and_breaks_ties_stably(spark):
    df = spark.createDataFrame(
        [("a", 1, "x"), ("a", 3, "y"), ("a", 3, "z"), ("b", None, "q"), ("b", 2, None),
         (None, 5, "n"), (None, 6, "m")],
        "k string, ts int, v string")
    got = {r["k"]: (r["ts"], r["v"]) for r in _rows(
        windows.latest_per_key(df, ["k"], [F.col("ts").desc_nulls_last()]))}
    # Tied rows fall to the larger remaining value; NULL keys form one group.
    assert got == {"a": (3, "z"), "b": (2, None), None: (6, "m")}


def _running_brute(rows):
    by_key = defaultdict(list)
    for r in rows:
        by_key[r[0]].append(r)
    out = {}
    for key, rs in by_key.items():
        rs.sort(key=lambda r: (r[1], r[2]))
        acc, n = 0, 0
        for r in rs:
            if r[3] is not None:
                acc, n = acc + r[3], n + 1
            day_vals = [x[3] for x in rs if x[1] <= r[1] and x[3] is not None]
            out[r[2]] = (acc if n else None, sum(day_vals) if day_vals else None)
    return out


@pytest.fixture
def slices(spark):
    """Keep small partitions apart, so that groups span several of them."""
    name = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(name)
    spark.conf.set(name, "false")
    yield
    spark.conf.set(name, before)


def test_running_totals_match_row_by_row_sums(spark, slices):
    rnd = random.Random(7)
    rows = []
    for i in range(400):
        key = "hot" if i % 3 else rnd.choice(["a", "b", "c"])
        day = dt.date(2024, 1, 1) + dt.timedelta(days=rnd.randrange(20))
        value = None if rnd.random() < 0.1 else rnd.randrange(-5, 50)
        rows.append((key, day, i, value))
    df = spark.createDataFrame(rows, "k string, d date, id int, v int")
    got = {r["id"]: (r["running_rows"], r["running_range"])
           for r in _rows(windows.running_totals(df, "k", "d", "id", "v"))}
    assert got == _running_brute(rows)


def test_running_totals_of_a_day_in_many_slices_and_of_rows_without_key_or_day(spark, slices):
    days = [None, dt.date(2024, 1, 1), dt.date(2024, 1, 2), dt.date(2024, 1, 3)]
    rows = [("hot", days[2] if i % 8 else days[i // 8 % 4], i, None if i % 5 == 0 else i % 11 - 4) for i in range(600)]
    rows += [(None, days[1], 1000 + i, 1) for i in range(40)] + [("empty", days[1 + i % 3], 2000 + i, None) for i in range(40)]
    df = spark.createDataFrame(rows, "k string, d date, id int, v int").repartition(5)
    got = {r["id"]: (r["running_rows"], r["running_range"])
           for r in _rows(windows.running_totals(df, "k", "d", "id", "v"))}
    # Rows without a day come before all days of their key.
    want = _running_brute([(k, d or dt.date(1, 1, 1), i, v) for k, d, i, v in rows])
    assert got == {i: want[i] if k and d else (None, None) for k, d, i, _ in rows}


def test_running_totals_move_rows_of_a_key_only_to_order_them(spark):
    df = spark.range(1000).selectExpr("id % 7 k", "id % 31 d", "id", "id v")
    plan = windows.running_totals(df, "k", "d", "id", "v")._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" not in plan and plan.count("BroadcastHashJoin") == 2


def test_expanding_stats_match_brute_force(spark, slices):
    rnd = random.Random(3)
    rows = [("hot" if i % 4 else "x", dt.date(2024, 2, 1) + dt.timedelta(days=rnd.randrange(9)), i,
             None if rnd.random() < 0.15 else float(rnd.randrange(100))) for i in range(200)]
    df = spark.createDataFrame(rows, "k string, d date, id int, v double")
    got = {r["id"]: (r["running_max"], r["running_min"], r["running_avg"])
           for r in _rows(windows.expanding_stats(df, "k", "d", "id", "v"))}
    for key in {r[0] for r in rows}:
        seen = []
        for r in sorted((r for r in rows if r[0] == key), key=lambda r: (r[1], r[2])):
            if r[3] is not None:
                seen.append(r[3])
            want = (max(seen), min(seen), sum(seen) / len(seen)) if seen else (None, None, None)
            g = got[r[2]]
            assert g[0] == want[0] and g[1] == want[1]
            assert (g[2] is None and want[2] is None) or abs(g[2] - want[2]) < 1e-9


def test_prefix_aggregates_split_hot_group_with_null_keys(spark, slices):
    rnd = random.Random(5)
    rows = [(None if i % 5 == 0 else "g", i, None if i % 7 == 0 else rnd.randrange(-9, 9))
            for i in range(300)]
    df = spark.createDataFrame(rows, "g string, o int, v int").repartition(6)
    specs = {"s": ("sum", "v"), "n": ("count", "v"), "hi": ("max", "v"), "lo": ("min", "v")}
    got = {r["o"]: (r["s"], r["n"], r["hi"], r["lo"])
           for r in _rows(windows.prefix_aggregates(df, ["g"], ["o"], specs))}
    want = {}
    for g in ("g", None):
        seen = []
        for r in sorted((r for r in rows if r[0] == g), key=lambda r: r[1]):
            if r[2] is not None:
                seen.append(r[2])
            want[r[1]] = ((sum(seen), len(seen), max(seen), min(seen)) if seen
                          else (None, 0, None, None))
    assert got == want


def test_interpolate_daily_fills_gaps_linearly(spark):
    d = dt.date(2024, 3, 1)
    pts = spark.createDataFrame(
        [("i", d, 10), ("i", d + dt.timedelta(days=4), 30), ("i", d + dt.timedelta(days=5), 0),
         ("j", d, 7)], "k string, day date, q int")
    got = sorted((r["k"], r["day"], r["q"], r["is_interpolated"])
                 for r in _rows(windows.interpolate_daily(pts, "k", "day", "q")))
    assert got == [("i", d, 10.0, False), ("i", d + dt.timedelta(days=1), 15.0, True),
                   ("i", d + dt.timedelta(days=2), 20.0, True),
                   ("i", d + dt.timedelta(days=3), 25.0, True),
                   ("i", d + dt.timedelta(days=4), 30.0, False),
                   ("i", d + dt.timedelta(days=5), 0.0, False), ("j", d, 7.0, False)]


def _apply_sequentially(target, feed):
    """Apply the feed batch by batch: within a batch each key's last change
    by (changed_at, change_id) counts; a re-added key starts with NULLs."""
    state = {k: dict(v) for k, v in target.items()}
    for batch in sorted({c["batch_id"] for c in feed}):
        last = {}
        for c in sorted((c for c in feed if c["batch_id"] == batch),
                        key=lambda c: (c["changed_at"], c["change_id"])):
            last[c["k"]] = c
        for k, c in last.items():
            if c["action"] == "DELETE":
                state.pop(k, None)
            elif k in state:
                state[k]["s"] = c["s"]
            else:
                state[k] = {"s": c["s"], "other": None}
    return state


def test_apply_change_batches_equals_sequential_application(spark):
    rnd = random.Random(11)
    target = {f"k{i}": {"s": f"s{i}", "other": f"o{i}"} for i in range(12)}
    feed = []
    for cid in range(80):
        feed.append({"k": f"k{rnd.randrange(16)}", "batch_id": rnd.randrange(4),
                     "changed_at": rnd.randrange(10), "change_id": cid,
                     "action": rnd.choice(["INSERT", "UPDATE", "DELETE"]),
                     "s": None if rnd.random() < 0.1 else f"n{cid}"})
    feed.append(dict(feed[0]))  # an exact repeat of one change
    t = spark.createDataFrame([(k, v["s"], v["other"]) for k, v in target.items()],
                              "k string, s string, other string")
    c = spark.createDataFrame(feed, "k string, batch_id int, changed_at int, change_id int, "
                                    "action string, s string")
    got = {r["k"]: {"s": r["s"], "other": r["other"]}
           for r in _rows(changes.apply_change_batches(t, c, ["k"], ["s"]))}
    assert got == _apply_sequentially(target, feed)


def test_capture_changes_reports_insert_update_delete(spark):
    old = spark.createDataFrame([("a", 1, None), ("b", 2, "x"), ("c", 3, "y")],
                                "k string, n int, t string")
    new = spark.createDataFrame([("a", 1, None), ("b", 2, "z"), ("d", 4, None)],
                                "k string, n int, t string")
    got = sorted(tuple(r) for r in changes.capture_changes(old, new, ["k"]).collect())
    assert got == [("b", "UPDATE", 2, "z"), ("c", "DELETE", 3, "y"), ("d", "INSERT", 4, None)]


def test_scd2_closes_each_version_at_the_next(spark):
    t = [dt.datetime(2024, 1, d) for d in (1, 5, 9)]
    v = spark.createDataFrame([("c", "A", t[0]), ("c", "B", t[1]), ("c", "B", t[1]),
                               ("c", "C", t[2]), ("e", "Z", t[1])], "k string, v string, ts timestamp_ntz")
    got = sorted(tuple(r) for r in changes.scd2_from_versions(
        v, "k", "ts", [F.col("v").desc()], ["v"]).collect())
    assert got == [("c", "A", t[0], t[1]), ("c", "B", t[1], t[2]), ("c", "C", t[2], None),
                   ("e", "Z", t[1], None)]
    at = changes.scd2_as_of(changes.scd2_from_versions(v, "k", "ts", [F.col("v").desc()], ["v"]),
                            dt.datetime(2024, 1, 6))
    assert sorted((r["k"], r["v"]) for r in at.collect()) == [("c", "B"), ("e", "Z")]


def test_encrypted_columns_round_trip_only_with_the_key(spark):
    df = spark.createDataFrame([("c1", "a@b.io"), ("c2", None), ("c3", "")], "id string, email string")
    key, other = b"k" * 32, b"x" * 32
    enc = governance.encrypt_columns(df, ["email"], key)
    assert all(r["email"] != "a@b.io" for r in enc.collect())
    back = {r["id"]: r["email"] for r in governance.decrypt_columns(enc, ["email"], key).collect()}
    assert back == {"c1": "a@b.io", "c2": None, "c3": ""}
    plan = enc._jdf.queryExecution().toString()
    assert key.hex() not in plan.lower() and key.decode() not in plan
    wrong = governance.decrypt_columns(enc, ["email"], other)
    assert wrong.filter(F.col("email").isNotNull()).count() == 0


def test_classify_and_mask_by_tag(spark):
    # Made-up contact rows for the test.
    df = spark.createDataFrame(
        [("C1", "Ann Lee", "ann@example.com", "555-123-4567", 3),
         ("C2", "Bo Chan", "bo@example.org", "(555) 987-6543", 4),
         ("C3", None, None, None, 5)],
        "customer_id string, full_name string, email string, phone string, visits int")
    tags = {r["column_name"]: r["semantic_type"] for r in
            governance.classify_columns(df, "contacts").collect()}
    assert tags == {"customer_id": "IDENTIFIER", "full_name": "NAME", "email": "EMAIL",
                    "phone": "PHONE", "visits": None}
    analyst = governance.Caller(user="u", role="ANALYST")
    admin = governance.Caller(user="a", role="DATA_ADMIN")
    tagged = {c: t for c, t in tags.items() if t in ("EMAIL", "PHONE", "NAME")}
    masked = {r["customer_id"]: r for r in governance.mask_classified(df, tagged, analyst).collect()}
    assert masked["C1"]["email"] == governance.EMAIL_MASK
    assert masked["C1"]["phone"] == "XXX-XXX-4567"
    assert masked["C3"]["phone"] is None and masked["C1"]["visits"] == 3
    clear = governance.mask_classified(df, tagged, admin)
    assert sorted(map(tuple, clear.collect())) == sorted(map(tuple, df.collect()))


def test_walk_down_gives_root_and_depth(spark):
    edges = spark.createDataFrame(
        [("r", None), ("a", "r"), ("b", "a"), ("c", "b"), ("s", None), ("t", "s"),
         ("x", "missing")], "id string, parent string")
    got = sorted(tuple(r) for r in hierarchy.walk_down(spark, edges, "id", "parent").collect())
    assert got == [("a", "r", "r", 1), ("b", "a", "r", 2), ("c", "b", "r", 3), ("r", None, "r", 0),
                   ("s", None, "s", 0), ("t", "s", "s", 1)]


def test_split_fields_agrees_with_csv_module(spark):
    import csv
    lines = ['1,"C1","2024-01-02",500,"a, b",x', '2,,"he said ""hi""",3,,', '"",",",""""', "plain"]
    got = [r["f"] for r in spark.createDataFrame([(ln,) for ln in lines], "line string")
           .select(extracts.split_fields(F.col("line")).alias("f")).collect()]
    assert got == [next(csv.reader([ln])) for ln in lines]


def test_walk_down_gives_nodes_on_a_cycle_once(spark):
    edges = spark.createDataFrame([("r", None), ("a", "r"), ("a", "b"), ("b", "a")],
                                  "id string, parent string")
    got = sorted(tuple(r) for r in hierarchy.walk_down(spark, edges, "id", "parent").collect())
    assert got == [("a", "r", "r", 1), ("b", "a", "r", 2), ("r", None, "r", 0)]


def test_walk_down_chooses_one_of_several_parents(spark):
    edges = spark.createDataFrame([("r", None), ("q", None), ("a", "r"), ("b", "a"), ("b", "r"), ("b", "q"),
                                   ("c", "b"), ("q", "a")], "id string, parent string")
    got = sorted(tuple(r) for r in hierarchy.walk_down(spark, edges, "id", "parent").collect())
    assert got == [("a", "r", "r", 1), ("b", "q", "q", 1), ("c", "b", "q", 2), ("q", None, "q", 0), ("r", None, "r", 0)]


def test_ranks_share_places_among_ties_and_put_null_last(spark):
    from millrace.operators.windows import rank_largest_first
    values = {"a": [5, 5, 9, None, None, 1], None: [2, 3], "b": [None]}
    df = spark.createDataFrame([(g, v) for g, vs in values.items() for v in vs], "g string, v int")
    expected = sorted(((g, v, 1 + len(ahead), 1 + len(set(ahead)), 1 + len(ahead) + (vs.count(v) - 1) / 2)
                       for g, vs in values.items() for v in vs
                       for ahead in [[o for o in vs if o is not None and (v is None or o > v)]]), key=str)
    assert sorted(map(tuple, rank_largest_first(df, ["g"], "v").collect()), key=str) == expected


def test_following_value_crosses_slices(spark):
    from millrace.operators.windows import following_value
    rows = [("hot", n * 7 % 3001) for n in range(3001)] + [("b", 5), ("c", 2), ("c", 1), (None, 4), (None, 3)]
    found = following_value(spark.createDataFrame(rows, "k string, v int"), ["k"], "v", "following").collect()
    later = {("b", 5): None, ("c", 1): 2, ("c", 2): None, (None, 3): 4, (None, 4): None}
    later |= {("hot", n): n + 1 if n < 3000 else None for n in range(3001)}
    assert len(found) == len(rows) and {(r.k, r.v): r.following for r in found} == later
