"""Edge cases of the operators on small rows built here (all ids and values are made up for the tests)."""

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from latetrack.functions.expressions import  haversine_km, parse_timestamp
from latetrack.operators import cleaning, evaluation, history, preparation
from latetrack.operators.ordering import exact_quantiles, global_prefix, grouped_quantiles, keyed_prefix, rolling_previous
from latetrack.operators.orders import master_orders, with_delay
from latetrack.sources.tables import RAW_SCHEMAS

ORDER_SCHEMA = RAW_SCHEMAS["shop_orders"]


def _order(oid, status="delivered", purchase="2022-01-01 10:00:00", approved="2022-01-01 11:00:00",
           carrier="2022-01-02 10:00:00", delivered="2022-01-10 10:00:00", estimated="2022-01-10 00:00:00",
           cust="c1"):
    return (oid, cust, status, purchase, approved, carrier, delivered, estimated)


def test_clean_orders_status_nulls_and_junk_dates(spark):
    rows = [_order("a", status="canceled"), _order("b", approved=None), _order("c", approved="junk"),
            _order("d", status="Delivered"), _order("e", status="delivered "), _order("f"), _order("f")]
    out = {r["order_id"]: r for r in cleaning.clean_orders(spark.createDataFrame(rows, ORDER_SCHEMA)).collect()}
    assert sorted(out) == ["c", "f"]
    assert out["c"]["order_approved_at"] is None
    assert cleaning.clean_orders(spark.createDataFrame(rows, ORDER_SCHEMA)).where("order_id = 'f'").count() == 2


@pytest.mark.parametrize("text,ok", [("2022-01-05 10:00:00", True), ("2022-02-30 10:15:00", False),
                                     ("0000-00-00 00:00:00", False), ("13/05/2022 14:22", False),
                                     ("2021-7-4 9:05", False), ("N/A", False), ("  ", False)])
def test_parse_timestamp_is_strict(spark, text, ok):
    v = spark.createDataFrame([(text,)], "s string").select(parse_timestamp("s").alias("t")).first()["t"]
    assert (v is not None) == ok


def test_clean_payments(spark):
    rows = [("o1", 1, "credit_card", 0, 10.0), ("o2", 1, "not_defined", 1, 0.0), ("o3", 1, "voucher", 1, 0.0),
            ("o4", 1, "credit_card", None, 5.0)]
    out = cleaning.clean_order_payments(spark.createDataFrame(rows, RAW_SCHEMAS["order_payments"]))
    got = {r["order_id"]: r["payment_type"] for r in out.collect()}
    assert got == {"o3": "Voucher", "o4": "Credit Card"}


def test_clean_products_drops_nan_and_zero_weight(spark):
    rows = [("p1", "a", 1.0, 1.0, 1.0, 1.0), ("p2", "a", float("nan"), 1.0, 1.0, 1.0),
            ("p3", "a", 0.0, 1.0, 1.0, 1.0), ("p4", None, 1.0, 1.0, 1.0, 1.0)]
    out = cleaning.clean_products(spark.createDataFrame(rows, RAW_SCHEMAS["products"]))
    assert [r["product_id"] for r in out.collect()] == ["p1"]


def test_floor_day_delay_and_range(spark):
    est = "2022-01-10 00:00:00"
    deliveries = {"m25": "2022-01-08 23:00:00", "m1": "2022-01-09 23:00:00", "p23": "2022-01-10 23:00:00",
                  "p25": "2022-01-11 01:00:00"}
    rows = [_order(k, delivered=v, estimated=est) for k, v in deliveries.items()]
    got = {r["order_id"]: r["Delayed_time"] for r in with_delay(cleaning.clean_orders(
        spark.createDataFrame(rows, ORDER_SCHEMA))).collect()}
    assert got == {"m25": -2, "m1": -1, "p23": 0, "p25": 1}
    rows = [_order("a", delivered="2022-01-06 00:00:00"), _order("b", delivered="2022-01-07 00:00:00"),
            _order("c", delivered="2022-01-22 00:00:00"), _order("d", delivered="2022-01-23 00:00:00"),
            _order("e", delivered="junk")]
    kept = master_orders(spark.createDataFrame(rows, ORDER_SCHEMA)).select("Delayed_time").collect()
    assert sorted(r[0] for r in kept) == [-3, 12]


def test_haversine(spark):
    df = spark.createDataFrame([(0.0, 0.0, 0.0, 1.0), (1.0, 1.0, 1.0, 1.0), (None, 0.0, 0.0, 1.0)],
                               "a double, b double, c double, d double")
    got = [r[0] for r in df.select(haversine_km("a", "b", "c", "d")).collect()]
    assert abs(got[0] - 111.195) < 1e-3 and got[1] == 0.0 and got[2] is None


def test_single_order_seller_has_null_std(spark):
    df = spark.createDataFrame([("o", "s", 2, 1.0, 1.0)],
                               "order_id string, seller_id string, Delayed_time bigint, price double, freight_value double")
    row = history.seller_delay_history(df).first()
    assert row["seller_order_count"] == 1 and row["seller_std_delay"] is None and row["seller_median_delay"] == 2.0


def _timeline(spark, delays, key="s"):
    base = dt.datetime(2022, 1, 1)
    rows = [(f"o{i}", key, base + dt.timedelta(days=i), d) for i, d in enumerate(delays)]
    return spark.createDataFrame(rows, "order_id string, seller_id string, order_purchase_timestamp timestamp_ntz, "
                                       "Delayed_time bigint")


def test_seller_rolling_example(spark):
    out = history.rolling_delay(_timeline(spark, [1, 3, 8]), "seller_id", {"seller_delay_rolling_7d": 7},
                                with_std_max=True).orderBy("order_id").collect()
    assert [r["seller_delay_rolling_7d"] for r in out] == [None, 1.0, 2.0]
    assert [round(r["seller_delay_std_rolling_7d"], 3) for r in out] == [0.0, 0.0, 1.414]
    assert [r["seller_delay_max_rolling_7d"] for r in out] == [None, 1.0, 3.0]


def test_blocked_window_equals_plain_window(spark):
    rng = np.random.default_rng(7)
    n = 400
    rows = [(f"o{i:04d}", f"s{int(rng.integers(0, 3))}", dt.datetime(2022, 1, 1) + dt.timedelta(hours=int(rng.integers(0, 300))),
             int(rng.integers(-3, 13))) for i in range(n)]
    df = spark.createDataFrame(rows, "order_id string, seller_id string, order_purchase_timestamp timestamp_ntz, "
                                     "Delayed_time bigint").repartition(5)
    aggs = {"m": (30, lambda w: F.avg("Delayed_time").over(w))}
    for keys in (["seller_id"], []):
        blocked = rolling_previous(df, keys, ["order_purchase_timestamp", "order_id"], aggs, block_rows=37)
        w = Window.partitionBy(*keys).orderBy("order_purchase_timestamp", "order_id").rowsBetween(-30, -1)
        plain = df.withColumn("m", F.avg("Delayed_time").over(w))
        a = {r["order_id"]: r["m"] for r in blocked.collect()}
        b = {r["order_id"]: r["m"] for r in plain.collect()}
        assert a.keys() == b.keys()
        assert all((a[k] is None and b[k] is None) or abs(a[k] - b[k]) < 1e-9 for k in a)


def test_keyed_prefix_matches_running_window(spark):
    rows = [(f"k{i % 3}", i, float(i % 5)) for i in range(200)]
    df = spark.createDataFrame(rows, "k string, t int, v double").repartition(4)
    out = keyed_prefix(df, ["k"], ["t"], {"s": F.col("v")})
    w = Window.partitionBy("k").orderBy("t")
    ref = df.withColumns({"s2": F.sum("v").over(w.rowsBetween(Window.unboundedPreceding, 0)),
                          "r2": F.row_number().over(w) - 1})
    got = {(r["k"], r["t"]): (r["s"], r["_key_row"]) for r in out.collect()}
    exp = {(r["k"], r["t"]): (r["s2"], r["r2"]) for r in ref.collect()}
    assert got == exp


def test_one_hot_drops_first_sorted_value(spark):
    df = spark.createDataFrame([("o1", "b"), ("o2", "a"), ("o3", None)], "order_id string, c string")
    out = preparation.one_hot_indicators(df, ["c"]).collect()
    assert [(r["order_id"], r["indicator"]) for r in out] == [("o1", "c_b")]


def test_skew_transform(spark):
    df = spark.createDataFrame([(v,) for v in (1, 2, 3, 4, 20)], "Delayed_time bigint")
    meta = preparation.target_skew_transform(df)
    assert abs(meta["skewness"] - 2.125) < 1e-3 and meta["type"] == "log1p" and meta["shift"] == 0.0
    df2 = spark.createDataFrame([(v - 4,) for v in (1, 2, 3, 4, 20)], "Delayed_time bigint")
    meta2 = preparation.target_skew_transform(df2)
    assert meta2["type"] == "log1p_shift" and meta2["shift"] == 4.0


def test_constant_feature_correlation_is_null(spark):
    df = spark.createDataFrame([(1.0, float(i)) for i in range(10)], "x double, Delayed_time double")
    ranked = preparation.correlation_ranking(df, ["x"])
    assert ranked == [("x", None)]


def test_robust_scaling(spark):
    df = spark.createDataFrame([(f"o{i}", float(a), float(b)) for i, (a, b) in enumerate(zip([1, 2, 3, 4, 5],
                                                                                          [0, 0, 0, 0, 1]))],
                               "order_id string, a double, b double")
    out = preparation.robust_scale(df, ["a", "b"]).orderBy("order_id").collect()
    assert [r["a"] for r in out] == [-1.0, -0.5, 0.0, 0.5, 1.0]
    assert [r["b"] for r in out] == [0.0, 0.0, 0.0, 0.0, 1.0]


def test_exact_quantiles_match_numpy(spark):
    vals = [1.0, 2.0, 3.0, 4.0, 20.0, 7.5, 7.5, -2.0]
    df = spark.createDataFrame([(v,) for v in vals], "x double").repartition(3)
    q = exact_quantiles(df, "x", {"p90": 0.9, "p50": 0.5, "p25": 0.25})
    for k, p in (("p90", 0.9), ("p50", 0.5), ("p25", 0.25)):
        assert abs(q[k] - float(np.quantile(vals, p))) < 1e-12
    g = grouped_quantiles(df.withColumn("k", F.lit("a")), ["k"], "x", {"m": 0.5}).first()["m"]
    assert abs(g - float(np.median(vals))) < 1e-12


def test_high_risk_rank_is_global(spark):
    df = spark.createDataFrame([(f"o{i}", float(i % 9)) for i in range(50)], "order_id string, predicted_delay_days double")
    out = evaluation.high_risk_orders(df.repartition(4), 5.0).orderBy("rank").collect()
    assert [r["rank"] for r in out] == list(range(1, len(out) + 1))
    assert all(a["predicted_delay_days"] >= b["predicted_delay_days"] for a, b in zip(out, out[1:]))


def test_prediction_bands(spark):
    df = spark.createDataFrame([(f"o{i}", v) for i, v in enumerate([-2.0, 0.0, 3.0, 7.0, 7.1])],
                               "order_id string, predicted_delay_days double")
    out = evaluation.prediction_bands(df).orderBy("order_id").collect()
    assert [r["delay_category"] for r in out] == ["very early", "early", "on time", "slight delay", "severe delay"]
    assert [r["risk_level"] for r in out] == ["low", "low", "medium", "high", "critical"]


def test_global_prefix_survives_repartitioning(spark):
    df = spark.createDataFrame([(i, 1.0) for i in range(300)], "i int, w double")
    for parts in (1, 7):
        out, totals = global_prefix(df.repartition(parts), ["i"], {"c": F.col("w")})
        assert totals["rows"] == 300
        assert all(r["_row"] == r["i"] and r["c"] == r["i"] + 1 for r in out.collect())


def test_quantiles_equal_numpy(spark):
    from latetrack.operators.ordering import column_quantiles
    rng = np.random.default_rng(11)
    rows = [(float(a), float(b) if i % 7 else None) for i, (a, b) in
            enumerate(zip(rng.normal(size=500).round(2), rng.integers(0, 20, size=500)))]
    df = spark.createDataFrame(rows, "a double, b double").repartition(4)
    qs = {"p10": 0.1, "p50": 0.5, "p95": 0.95}
    local = column_quantiles(df, ["a", "b"], qs)
    for c in ("a", "b"):
        vals = [r[0 if c == "a" else 1] for r in rows if r[0 if c == "a" else 1] is not None]
        for k, q in qs.items():
            assert abs(local[c][k] - float(np.quantile(vals, q))) < 1e-9


def test_point_in_time_history_for_separate_probes(spark):
    t0 = dt.datetime(2022, 1, 1)
    events = spark.createDataFrame(
        [("e1", "s", t0, t0 + dt.timedelta(days=2), 1), ("e2", "s", t0, t0 + dt.timedelta(days=5), 4),
         ("e3", "s", t0, t0 + dt.timedelta(days=9), -1)],
        "order_id string, seller_id string, order_purchase_timestamp timestamp_ntz, "
        "order_delivered_customer_date timestamp_ntz, Delayed_time bigint")
    probes = spark.createDataFrame(
        [("p1", "s", t0 + dt.timedelta(days=5)), ("p2", "s", t0 + dt.timedelta(days=10)), ("p3", "s", t0)],
        "order_id string, seller_id string, order_purchase_timestamp timestamp_ntz")
    out = {r["order_id"]: r for r in history.point_in_time_seller_history(events, probes=probes).collect()}
    assert out["p1"]["prior_orders"] == 1 and out["p1"]["prior_avg_delay"] == 1.0
    assert out["p2"]["prior_orders"] == 3 and abs(out["p2"]["prior_late_rate"] - 2 / 3) < 1e-12
    assert out["p3"]["prior_orders"] == 0 and out["p3"]["prior_avg_delay"] is None


def test_seller_violation_stream_counts_each_order_once(spark):
    import tempfile
    from latetrack.streaming import orders_stream
    root = tempfile.mkdtemp(prefix="latetrack-stream-")
    late = _order("a", delivered="2022-01-12 00:00:00")
    early = _order("b", delivered="2022-01-09 00:00:00")
    for i, rows in enumerate([[late, early], [late]]):
        spark.createDataFrame(rows, ORDER_SCHEMA).coalesce(1).write.parquet(f"{root}/in/part_{i}")
    items = spark.createDataFrame([("a", 1, "p", "s1", "2022-01-01 00:00:00", 1.0, 1.0),
                                   ("b", 1, "p", "s1", "2022-01-01 00:00:00", 1.0, 1.0)], RAW_SCHEMAS["order_items"])
    stream = orders_stream.order_file_stream(spark, f"{root}/in/*")
    orders_stream.seller_violation_stream(stream, items, f"{root}/out", f"{root}/ckpt").awaitTermination()
    row = spark.read.parquet(f"{root}/out").first()
    assert (row["seller_id"], row["delivered_orders"], row["violations"], row["violation_rate"]) == ("s1", 2, 1, 50.0)


def test_results_do_not_depend_on_session_time_zone(spark, data_root):
    import os
    from latetrack.plans import reports
    folder = os.path.join(data_root, "sf0.001")

    def snapshot():
        m = master_orders(spark.read.parquet(f"{folder}/shop_orders.parquet"))
        hold = evaluation.holdout_last_months(m, m).count()
        trend = sorted(tuple(r) for r in reports.monthly_delivery_trend(spark, folder).collect())
        runs_ = sorted(tuple(r) for r in reports.run_history_load(spark, folder).collect())
        return hold, trend, runs_

    before = snapshot()
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
        after = snapshot()
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert before == after


def test_hot_key_rolling_and_quantiles_match_plain_results(spark):
    from latetrack.operators.ordering import column_quantiles
    rng = np.random.default_rng(5)
    n = 30000
    keys = np.where(rng.random(n) < 1 / 3, "hot", np.char.add("k", rng.integers(0, 50, n).astype(str)))
    hours = rng.integers(0, 24 * 400, n)
    ys = rng.integers(-3, 13, n)
    rows = [(f"o{i:06d}", str(k), dt.datetime(2021, 1, 1) + dt.timedelta(hours=int(h)), int(y))
            for i, (k, h, y) in enumerate(zip(keys, hours, ys))]
    df = spark.createDataFrame(rows, "order_id string, seller_id string, order_purchase_timestamp timestamp_ntz, "
                                     "Delayed_time bigint").repartition(6)
    aggs = {"m": (30, lambda w: F.avg("Delayed_time").over(w)), "x": (7, lambda w: F.max("Delayed_time").over(w))}
    blocked = rolling_previous(df, ["seller_id"], ["order_purchase_timestamp", "order_id"], aggs, block_rows=2000)
    w = Window.partitionBy("seller_id").orderBy("order_purchase_timestamp", "order_id")
    plain = df.withColumns({"m": F.avg("Delayed_time").over(w.rowsBetween(-30, -1)),
                            "x": F.max("Delayed_time").over(w.rowsBetween(-7, -1))})
    a = {r["order_id"]: (r["m"], r["x"]) for r in blocked.collect()}
    b = {r["order_id"]: (r["m"], r["x"]) for r in plain.collect()}
    assert a.keys() == b.keys()
    assert all(a[k][1] == b[k][1] and ((a[k][0] is None and b[k][0] is None) or abs(a[k][0] - b[k][0]) < 1e-9)
               for k in a)
    jittered = df.withColumn("v", F.col("Delayed_time") + (F.abs(F.hash("order_id")) % 1000) / 1000.0)
    q = column_quantiles(jittered, ["v"], {"p90": 0.9})
    vals = [r["v"] for r in jittered.select("v").collect()]
    assert abs(q["v"]["p90"] - float(np.quantile(vals, 0.9))) < 1e-9


def test_seeded_sample_equals_smallest_hashes(spark):
    from latetrack.functions.expressions import seeded_unit_hash
    df = spark.createDataFrame([(f"o{i:05d}", i) for i in range(5000)], "order_id string, v int").repartition(7)
    got = {r["order_id"] for r in evaluation.seeded_sample(df, 300).collect()}
    ranked = df.withColumn("_h", seeded_unit_hash("order_id", 42)).orderBy("_h", "order_id").limit(300)
    assert got == {r["order_id"] for r in ranked.collect()}
    assert evaluation.seeded_sample(df, 6000).count() == 5000


def test_high_risk_summary_counts_the_threshold_itself(spark):
    df = spark.createDataFrame([("a", 4.9), ("b", 5.0), ("c", 8.0), ("d", None)], "order_id string, predicted_delay_days double")
    assert tuple(evaluation.high_risk_summary(df).first()) == (2, 6.5, 8.0)
    assert tuple(evaluation.high_risk_summary(df, 9.0).first()) == (0, None, None)
