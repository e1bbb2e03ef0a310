"""Following deliveries and ranges around predictions, on orders made up for the tests."""

import math
import os
import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from latetrack.operators.ordering import value_at_rank
from latetrack.plans import delivery, monitoring

SCHEMA = f"order_id string, customer_state string, {delivery.BOUGHT} timestamp_ntz, {delivery.HANDED} timestamp_ntz, {delivery.GOT} timestamp_ntz, {delivery.DUE} timestamp_ntz"
START = datetime(2022, 3, 1)


def made_up_orders(n=150, seed=3):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        bought = START + timedelta(hours=rng.randrange(24 * 40))
        handed, got = (bought + timedelta(hours=rng.randrange(24 * d)) for d in (5, 20))
        due = bought + timedelta(days=rng.randrange(-1, 25))
        rows.append([f"o{i}", rng.choice(["SP", "SP", "RJ", None]), bought, rng.choice([handed, handed, None]), rng.choice([got, got, got, None]),
                     rng.choice([due] * 5 + [None])])
    return rows


def test_backlog_adds_up_day_by_day(spark):
    rows = delivery.backlog_by_day(spark.createDataFrame(made_up_orders(), SCHEMA)).collect()
    days = {}
    for r in sorted(rows, key=lambda r: r["day"]):
        before = days.get(r["customer_state"], 0)
        assert r["open_orders"] == before + r["new_orders"] - r["delivered_orders"] == r["waiting_orders"] + r["in_transit_orders"]
        days[r["customer_state"]] = r["open_orders"]
    assert set(days) == {"SP", "RJ", None} and len(rows) == 3 * len({r["day"] for r in rows})


def chances(spark, rows):
    return {r["order_id"]: r["on_time_probability"] for r in delivery.arrival_chances(spark.createDataFrame(rows, SCHEMA)).collect()}


def test_chances_match_brute_force(spark):
    rows = made_up_orders()
    now = max(r[2] for r in rows)
    found = chances(spark, rows)
    seen = [(r[1], (r[4] if r[4] and r[4] <= now else now) - r[2], bool(r[4] and r[4] <= now)) for r in rows]

    def left(state, t):
        own = [(d, a) for s, d, a in seen if s == state]
        return math.prod(1 - own.count((u, True)) / sum(d >= u for d, _ in own) for u in {d for d, a in own if a and d <= t})

    still_open = [r for r in rows if not (r[4] and r[4] <= now)]
    assert set(found) == {r[0] for r in still_open}
    for o, state, bought, _, _, due in still_open:
        want = None if due is None else 0 if due <= now else 1 - left(state, due - bought) / left(state, now - bought)
        assert found[o] == pytest.approx(want, abs=1e-9)


def test_chances_ignore_the_future_and_grow_with_the_promise(spark):
    rows = made_up_orders()
    now = max(r[2] for r in rows)
    found = chances(spark, rows)
    moved = [r[:4] + [r[4] + timedelta(days=9) if r[4] and r[4] > now else r[4], r[5]] for r in rows]
    assert chances(spark, moved) == pytest.approx(found)
    later = chances(spark, [r[:5] + [r[5] and (r[5] + timedelta(days=4) if r[0] in found else r[5])] for r in rows])
    assert all(later[o] >= p - 1e-12 for o, p in found.items() if p is not None)


def test_empty_tables_give_no_rows(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert delivery.backlog_by_day(none).count() == delivery.arrival_chances(none).count() == 0


def test_value_at_rank(spark):
    rng = random.Random(8)
    rows = [(rng.choice(["a", "a", "a", "b", None]), rng.choice([*range(12), None])) for _ in range(200)] + [("c", 5)]
    out = value_at_rank(spark.createDataFrame(rows, "k string, v int"), ["k"], "v", F.ceil((F.col("n") + 1) * 0.9), "at").collect()
    groups = {k: sorted(v for g, v in rows if g == k and v is not None) for k in "abc"}
    assert {r["k"]: (r["n"], r["at"]) for r in out} == {
        k: (len(v), dict(enumerate(v, 1)).get(math.ceil((len(v) + 1) * 9 / 10))) for k, v in groups.items()}


def margin_of(errors):
    k = (9 * (len(errors) + 1) + 9) // 10
    return sorted(errors)[k - 1] if k <= len(errors) else None


def test_margins_fall_back_to_all_states(spark):
    rng = random.Random(4)
    rows = [(s, rng.random() * 9) for s, n in (("SP", 40), ("RJ", 9), ("AC", 8), (None, 3)) for _ in range(n)]
    margins = monitoring.margins_by_state(spark.createDataFrame(rows, "customer_state string, error double"))
    asked = [("SP", 1.5), ("RJ", 0.0), ("AC", 2.0), (None, 3.0), ("XX", 1.0), ("SP", None)]
    out = monitoring.with_intervals(spark.createDataFrame(asked, "customer_state string, predicted_delay double"), margins).collect()
    every = margin_of([e for _, e in rows])
    own = {s: margin_of([e for t, e in rows if t == s]) for s in ("SP", "RJ")}
    want = {(s, p): None if p is None else own.get(s, every) for s, p in asked}
    assert {(r["customer_state"], r["predicted_delay"]): r["margin"] for r in out} == want
    assert all(r["margin"] is None or (r["lower"], r["upper"]) == (r["predicted_delay"] - r["margin"], r["predicted_delay"] + r["margin"]) for r in out)
    none = monitoring.margins_by_state(spark.createDataFrame(rows[-3:], "customer_state string, error double"))
    assert monitoring.with_intervals(spark.createDataFrame(asked, "customer_state string, predicted_delay double"), none).where("margin is not null").count() == 0


def test_every_order_of_the_last_months_gets_a_prediction(spark, data_root, monkeypatch):
    monkeypatch.setattr(monitoring, "MIN_TRAIN_ROWS", 10)  # the smallest tables hold few orders
    monkeypatch.setattr(monitoring, "FINAL_PARAMS", {"n_estimators": 2, "max_depth": 2})
    rows = monitoring.delay_prediction_intervals(spark, os.path.join(data_root, "sf0.001")).collect()
    assert {r["part"] for r in rows} == {"calibration", "holdout"} and len({r["order_id"] for r in rows}) == len(rows)
    every = margin_of([abs(r["Delayed_time"] - r["predicted_delay"]) for r in rows if r["part"] == "calibration"])
    for r in rows:
        assert r["margin"] is not None or every is None
        assert r["inside"] == (None if r["margin"] is None else abs(r["Delayed_time"] - r["predicted_delay"]) <= r["margin"])
