"""Model laws on rows built here: closed-form linear fit, folds, planted signal, save and reload."""

import numpy as np
from pyspark.sql import functions as F


def _planted(spark, n=600, seed=3):
    rng = np.random.default_rng(seed)
    x1, x2 = rng.normal(size=n), rng.normal(size=n)
    y = 2.0 * x1 - 1.0 * x2 + (x1 > 0.5) * 3.0 + rng.normal(scale=0.3, size=n)
    rows = [(f"o{i:05d}", float(a), float(b), float(c)) for i, (a, b, c) in enumerate(zip(x1, x2, y))]
    return spark.createDataFrame(rows, "order_id string, x1 double, x2 double, Delayed_time double"), (x1, x2, y)


def test_batch_scoring_covers_open_orders_with_consistent_bands(spark, data_root):
    import os
    from latetrack.plans.models import OPEN_EXCLUDED_STATUSES, batch_scoring
    folder = os.path.join(data_root, "sf0.01")
    out = batch_scoring(spark, folder).collect()
    orders = spark.read.parquet(f"{folder}/shop_orders.parquet")
    open_ids = {r[0] for r in orders.where(~F.col("order_status").isin(*OPEN_EXCLUDED_STATUSES)
                                           & F.col("order_id").isNotNull()).select("order_id").distinct().collect()}
    assert {r["order_id"] for r in out} == open_ids and len(out) == len(open_ids)
    for r in out:
        p = r["predicted_delay_days"]
        cat = ("very early" if p <= -2 else "early" if p <= 0 else "on time" if p <= 3
               else "slight delay" if p <= 7 else "severe delay")
        risk = "low" if p <= 0 else "medium" if p <= 3 else "high" if p <= 7 else "critical"
        assert (r["delay_category"], r["risk_level"]) == (cat, risk)


def test_selection_follows_from_the_ranks(spark):
    from latetrack.plans.monitoring import selection_report
    df, _ = _planted(spark, n=300)
    df = df.withColumn("Delayed_time", F.round("Delayed_time")).withColumn("flat", F.lit(1.0)).withColumn("gone", F.lit(None).cast("double"))
    rows = selection_report(df, ["x1", "x2", "flat", "gone"], top=2, min_corr=0.05).collect()
    by = {r["feature"]: r for r in rows}
    assert all(abs(r["mean_rank"] - (r["corr_rank"] + r["mi_rank"] + r["forest_rank"]) / 3) < 1e-12 for r in rows)
    assert [f for f, r in by.items() if r["selected"]] == ["x1", "x2"]
    assert by["flat"]["low_variance"] and by["flat"]["abs_corr"] is None and by["gone"]["null_count"] == 300 and not by["gone"]["low_variance"]
