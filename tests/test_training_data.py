"""Point-in-time records, the saved preparation, the integrity gate and drift, on rows made up for the tests."""

import itertools
import math
import random
from datetime import datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from latetrack.operators.evaluation import distribution_distance, errors_by_segment
from latetrack.operators.history import group_histories
from latetrack.operators.prepared import fit_preparation, load_preparation
from latetrack.sources import gate

ORDER_SCHEMA = ("order_id string, order_purchase_timestamp timestamp_ntz, order_delivered_customer_date timestamp_ntz, "
                "Delayed_time bigint, seller string, route string, global string")
START = datetime(2022, 1, 1)


def made_up_orders(n=120, seed=1):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        bought = START + timedelta(hours=rng.randrange(600))
        got = bought + timedelta(hours=rng.randrange(-30, 300))  # a few arrive before they are bought
        rows.append([f"o{i}", rng.choice([bought] * 9 + [None]), rng.choice([got] * 9 + [None]), rng.randrange(-3, 13),
                     rng.choice(["hot", "hot", "a", "b", None]), rng.choice(["x", "y", None]), "all"])
    return rows


def histories(spark, rows):
    out = group_histories(spark.createDataFrame(rows, ORDER_SCHEMA), ["seller", "route", "global"]).collect()
    return {r["order_id"]: r.asDict() for r in out}


def test_group_histories_match_brute_force(spark):
    rows = made_up_orders()
    found = histories(spark, rows)
    for o in rows:
        for at, group in ((4, "seller"), (5, "route"), (6, "global")):
            past = [p[3] for p in rows if p is not o and o[at] and p[at] == o[at] and o[1] and p[2] and p[2] < o[1]]
            got = [found[o[0]][f"{group}_prior_{c}"] for c in ("orders", "avg_delay", "late_rate")]
            want = [len(past), np.mean(past), np.mean([d > 0 for d in past])] if past else [0, None, None]
            assert got == pytest.approx(want)


def test_moving_a_later_delivery_changes_nothing_before_it(spark):
    rows = made_up_orders()
    before = histories(spark, rows)
    moved = max((r for r in rows if r[2]), key=lambda r: r[2])
    was, moved[2] = moved[2], moved[2] - timedelta(hours=40)
    after = histories(spark, rows)
    early = [r[0] for r in rows if r[1] and r[1] <= min(was, moved[2]) and r is not moved]
    assert early and all(before[i] == after[i] for i in early)


def feature_rows(n=200, seed=2, shift=0):
    rng = np.random.default_rng(seed)
    a, b, c = rng.normal(5, 2, n), rng.integers(0, 4, n).astype(float), rng.exponential(3, n)
    y = np.clip(np.round(a - 4 + b + rng.normal(size=n)), -3, 12).astype(int)
    return [(f"o{i}", int(y[i]) + shift * (i % 4 == 0), i % 4 == 0, float(a[i]), None if i % 17 == 0 else float(b[i]), float(c[i]), 1.0)
            for i in range(n)]


FEATURE_SCHEMA = "order_id string, Delayed_time bigint, holdout boolean, a double, b double, c double, flat double"


def prepare_by_hand(rows):
    """The same preparation with numpy, NULL as NaN."""
    y = np.array([r[1] for r in rows], float)
    train = np.array([not r[2] for r in rows])
    table = {f: np.array([np.nan if r[k] is None else r[k] for r in rows]) for k, f in ((3, "a"), (4, "b"), (5, "c"))}

    def top(n):
        corr = {}
        for f, v in table.items():
            use = train & ~np.isnan(v)
            corr[f] = abs(np.corrcoef(v[use], y[use])[0, 1])
        return sorted(corr, key=lambda f: (-corr[f], f))[:n]

    for f, g in itertools.combinations(top(10), 2):
        table[f"{f}_x_{g}"] = table[f] * table[g]
        with np.errstate(divide="ignore", invalid="ignore"):
            table[f"{f}_div_{g}"] = np.where(table[g] == 0, np.where(np.isnan(table[f]), np.nan, 0.0), table[f] / table[g])
    for f in top(5):
        table[f"{f}_squared"], table[f"{f}_cubed"] = table[f] ** 2, table[f] ** 3
    for f, v in table.items():
        low, mid, high = np.nanquantile(v[train], [0.25, 0.5, 0.75])
        table[f] = (v - mid) / ((high - low) or 1.0)
    return table


def test_preparation_matches_numpy_and_survives_saving(spark, tmp_path):
    rows = feature_rows()
    df = spark.createDataFrame(rows, FEATURE_SCHEMA)
    fitted = fit_preparation(df.where("not holdout"), ["a", "b", "c", "flat"])
    want = prepare_by_hand(rows)
    assert fitted.dropped == ["flat"] and sorted(fitted.features) == sorted(want)
    fitted.save(str(tmp_path / "prep"))
    loaded = load_preparation(spark, str(tmp_path / "prep"))
    for one in (fitted, loaded):
        out = {r["order_id"]: r for r in one.apply(df).collect()}
        for f, v in want.items():
            got = np.array([np.nan if out[r[0]][f] is None else out[r[0]][f] for r in rows])
            assert np.allclose(got, v, rtol=1e-9, atol=1e-9, equal_nan=True), f
    # Rows to score have no delay.
    assert "target" not in loaded.apply(df.drop("Delayed_time")).columns


def test_hold_out_delays_do_not_reach_the_preparation(spark):
    def run(shift):
        df = spark.createDataFrame(feature_rows(shift=shift), FEATURE_SCHEMA)
        fitted = fit_preparation(df.where("not holdout"), ["a", "b", "c", "flat"])
        return sorted(tuple(r) for r in fitted.apply(df).select("order_id", F.when(~F.col("holdout"), F.col("target")), *fitted.features)
                      .fillna(-999.0).collect())

    assert run(0) == run(5)


SHOP = {"parents": "k string, v double", "children": "c string, k string", "grandchildren": "g int, c string"}
LINKS = {"parents": {}, "children": {"k": "parents"}, "grandchildren": {"c": "children"}}


def test_gate_cascades_and_rejects_nothing_twice(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(gate, "COPIES_PER_TASK", 3)
    rows = {"parents": [("a", 1.0), ("b", float("nan")), ("b", float("nan")), (None, None), (None, None)],
            "children": [("c1", "a")] * 9 + [("c2", "gone"), ("c3", None), ("c4", "b")],
            "grandchildren": [(1, "c1"), (2, "c2"), (2, "c2"), (3, "c3"), (4, "none"), (5, None)]}
    tables = {n: spark.createDataFrame(r, SHOP[n]) for n, r in rows.items()}
    report = {(r["table"], r["rule"]): tuple(r)[2:] for r in gate.gate_tables(spark, tables, str(tmp_path / "one"), LINKS).collect()}
    assert report == {("parents", "repeated"): (5, 2, 3), ("children", "repeated"): (12, 8, 2), ("children", "k"): (4, 2, 2),
                      ("grandchildren", "repeated"): (6, 1, 1), ("grandchildren", "c"): (5, 4, 1)}
    accepted = gate.accepted_tables(spark, str(tmp_path / "one"), list(tables))
    for name, table in tables.items():
        kept_out = spark.read.parquet(str(tmp_path / "one" / "quarantine" / name))
        together = accepted[name].unionByName(kept_out.drop("failed_rules"))
        assert sorted(map(str, together.collect())) == sorted(map(str, table.collect()))
        assert kept_out.where("size(failed_rules) = 0").count() == 0
    again = gate.gate_tables(spark, accepted, str(tmp_path / "two"), LINKS)
    assert again.where("failed_rows > 0").count() == 0


def test_gate_refuses_references_in_a_circle(spark, tmp_path):
    table = spark.createDataFrame([("a", "b")], "x string, y string")
    with pytest.raises(ValueError):
        gate.gate_tables(spark, {"p": table, "q": table}, str(tmp_path), {"p": {"x": "q"}, "q": {"x": "p"}})


def test_distribution_distance_matches_brute_force(spark):
    rng = random.Random(4)
    rows = [(rng.choice([None, *range(6)]), rng.random(), float(i >= 60), None if i < 60 else 1.0, i >= 60) for i in range(100)]
    rows = [tuple(float(x) if isinstance(x, int) and not isinstance(x, bool) else x for x in r) for r in rows]
    df = spark.createDataFrame(rows, "ties double, free double, apart double, late_only double, new boolean")
    names = ["ties", "free", "apart", "late_only"]
    out = {r["feature"]: r for r in distribution_distance(df, names, "new").collect()}
    for k, f in enumerate(names):
        old, new = ([r[k] for r in rows if r[4] == side and r[k] is not None] for side in (False, True))
        gaps = [abs(sum(v <= x for v in old) / len(old) - sum(v <= x for v in new) / len(new)) for x in old + new] if old and new else [None]
        assert out[f]["ks_distance"] == pytest.approx(max(gaps)) and (out[f]["earlier_count"], out[f]["recent_count"]) == (len(old), len(new))
        assert out[f]["earlier_null_pct"] == pytest.approx(100 - len(old) * 100 / 60)
    assert out["apart"]["ks_distance"] == 1 and out["late_only"]["earlier_mean"] is None
    scaled = distribution_distance(df.withColumn("free", F.col("free") * 7), ["free"], "new").first()
    assert math.isclose(scaled["ks_distance"], out["free"]["ks_distance"])


def test_segments_add_up_and_bands_close_on_the_left(spark):
    rows = [(float(e), 0.0, s, t) for e, s, t in [(1, "a", None), (-1, "a", "x"), (0.5, None, "x"), (5, "b", "x"), (2, "b", "y"), (3, "UNKNOWN", "y")]]
    out = {(r["dimension"], r["segment"]): r for r in errors_by_segment(
        spark.createDataFrame(rows, "Delayed_time double, Delayed_time_predicted double, s string, t string"), ["s", "t"]).collect()}
    whole = out["all", "all"]
    assert tuple(whole)[2:] == (6, 12.5 / 6, 10.5 / 6, 1, 2, 1, 1, 1)
    assert out["s", "UNKNOWN"]["orders"] == 2 and out["s", "a"]["bias"] == 0
    for d in "st":
        assert sum(r["orders"] for (x, _), r in out.items() if x == d) == 6
    assert all(sum(tuple(r)[5:]) == r["orders"] for r in out.values())
