"""Prediction error reports: regression metrics, hold-out selection, error bands and profiles.

All take a scored frame with the actual delay and a prediction column, so they serve
the trained model and any other prediction alike.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from latetrack.functions.expressions import band_left_closed, band_right_closed, seeded_unit_hash
from latetrack.operators.ordering import exact_quantiles, global_prefix, keyed_prefix
from latetrack.operators.orders import TARGET

PRED = "Delayed_time_predicted"
MAPE_EPS = 1e-10

# Absolute-error bands, closed on the left.
ERROR_EDGES = [1, 2, 3]
ERROR_LABELS = ["excellent", "good", "acceptable", "poor"]
# Actual-delay bands, open on the left and closed on the right.
DELAY_BAND_EDGES = [-1, 0, 3, 6]
DELAY_BAND_LABELS = ["(-10,-1]", "(-1,0]", "(0,3]", "(3,6]", "(6,20]"]
# Prediction bands, closed on the right.
DELAY_CATEGORY_EDGES = [-2, 0, 3, 7]
DELAY_CATEGORY_LABELS = ["very early", "early", "on time", "slight delay", "severe delay"]
RISK_EDGES = [0, 3, 7]
RISK_LABELS = ["low", "medium", "high", "critical"]


def regression_metrics(df: DataFrame, y: str = TARGET, p: str = PRED) -> DataFrame:
    """n, MAE, RMSE and R² (NULL when the actual value is constant) in one aggregate."""
    e = F.col(y) - F.col(p)
    agg = df.agg(F.count(F.lit(1)).alias("n"), F.avg(F.abs(e)).alias("mae"),
                 F.sqrt(F.avg(e * e)).alias("rmse"), F.sum(e * e).alias("_sse"),
                 F.var_pop(y).alias("_vp"))
    sst = F.col("_vp") * F.col("n")
    return agg.select("n", "mae", "rmse",
                      F.when(sst > 0, F.lit(1.0) - F.col("_sse") / sst).alias("r2"))


def holdout_start_time(orders: DataFrame, months: int = 3, ts: str = "order_purchase_timestamp") -> datetime | None:
    """Latest purchase time of ``orders`` minus ``months`` calendar months; None without any time.

    Pass all clean delivered orders: a later filter on the delay can drop the latest of them.
    """
    latest = orders.agg(F.max(ts)).collect()[0][0]
    return None if latest is None else _shift_months(latest, -months)


def holdout_start(orders: DataFrame, months: int = 3, ts: str = "order_purchase_timestamp") -> Column | None:
    """The time of ``holdout_start_time`` as a column."""
    cut = holdout_start_time(orders, months, ts)
    return None if cut is None else F.lit(cut.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def holdout_last_months(df: DataFrame, orders: DataFrame, months: int = 3,
                        ts: str = "order_purchase_timestamp") -> DataFrame:
    """Rows of ``df`` purchased in the last ``months`` months of all clean delivered ``orders``."""
    start = holdout_start(orders, months, ts)
    return df.limit(0) if start is None else df.where(F.col(ts) >= start)


def _shift_months(ts, months: int):
    """Same wall-clock time ``months`` calendar months away; the day is clamped to the month end."""
    import calendar
    y, m = divmod(ts.month - 1 + months, 12)
    year, month = ts.year + y, m + 1
    day = min(ts.day, calendar.monthrange(year, month)[1])
    return ts.replace(year=year, month=month, day=day)


def backtest_metrics(df: DataFrame, y: str = TARGET, p: str = PRED) -> DataFrame:
    """n, MAE, RMSE, R², MAPE (all rows and non-zero actuals) and the exact median absolute error."""
    e = F.col(y) - F.col(p)
    ape = F.abs(e / (F.col(y) + F.lit(MAPE_EPS)))
    base = df.where(F.col(y).isNotNull()).withColumn("_ae", F.abs(e))
    agg = base.agg(F.count(F.lit(1)).alias("n_samples"), F.avg("_ae").alias("mae"),
                   F.sqrt(F.avg(e * e)).alias("rmse"), F.sum(e * e).alias("_sse"), F.var_pop(y).alias("_vp"),
                   (F.avg(ape) * 100).alias("mape"), (F.avg(F.when(F.col(y) != 0, ape)) * 100).alias("mape_nonzero"))
    med = exact_quantiles(base, "_ae", {"m": 0.5})["m"]
    sst = F.col("_vp") * F.col("n_samples")
    return agg.select("n_samples", "mae", "rmse", F.when(sst > 0, F.lit(1.0) - F.col("_sse") / sst).alias("r2"),
                      "mape", "mape_nonzero", F.lit(med).cast("double").alias("median_ae"))


def error_bands(df: DataFrame, y: str = TARGET, p: str = PRED) -> DataFrame:
    """Count and percentage of rows per absolute-error band; all four bands are kept."""
    spark = df.sparkSession
    a = F.abs(F.col(y) - F.col(p))
    b = df.withColumn("band", band_left_closed(a, ERROR_EDGES, ERROR_LABELS))
    total = F.sum("count").over(Window.partitionBy())
    agg = b.where(F.col("band").isNotNull()).groupBy("band").agg(F.count(F.lit(1)).alias("count"))
    bands = spark.createDataFrame([(x, i) for i, x in enumerate(ERROR_LABELS)], "band string, _ord int")
    out = bands.join(agg, "band", "left").withColumn("count", F.coalesce("count", F.lit(0)).cast("bigint"))
    # The window runs over the four band rows only.
    return out.withColumn("pct", F.try_divide(F.col("count") * 100.0, total)).orderBy("_ord").select(
        "band", "count", "pct")


SEGMENT_BANDS = {"under_1_day": (0, 1), "from_1_to_2": (1, 2), "from_2_to_3": (2, 3), "from_3_to_5": (3, 5), "from_5_days": (5, None)}


def errors_by_segment(df: DataFrame, dimensions: list[str], y: str = TARGET, p: str = PRED) -> DataFrame:
    """Error size, direction and bands for every value of every dimension, and over all rows.

    One row per dimension and segment, plus ``all``/``all``: orders, mae, bias (mean of actual minus
    predicted) and the orders in five bands of the absolute error, each closed on the left. A missing
    value is the segment ``UNKNOWN``. All dimensions come from one aggregate over grouping sets.
    """
    error = F.col(y) - F.col(p)
    rows = df.select(error.alias("_e"), *[F.coalesce(F.col(d).cast("string"), F.lit("UNKNOWN")).alias(d) for d in dimensions])
    size = F.abs("_e")
    bands = [F.count_if((size >= low) & (size < high if high else F.lit(True))).alias(name) for name, (low, high) in SEGMENT_BANDS.items()]
    # Exactly one dimension, or none, is set in each row; the others are NULL.
    sets = rows.groupingSets([[d] for d in dimensions] + [[]], *dimensions).agg(
        F.count(F.lit(1)).alias("orders"), F.avg(size).alias("mae"), F.avg("_e").alias("bias"), *bands)
    name = F.coalesce(*[F.when(F.col(d).isNotNull(), d) for d in dimensions], F.lit("all"))
    return sets.where("orders > 0").select(name.alias("dimension"), F.coalesce(*dimensions, F.lit("all")).alias("segment"),
                                           "orders", "mae", "bias", *SEGMENT_BANDS)


def distribution_distance(df: DataFrame, features: list[str], recent: str) -> DataFrame:
    """How far each feature's distribution in ``recent`` rows is from that in the others.

    Per feature: non-NULL counts, percentage of NULLs and means of both periods, and ``ks_distance``, the
    largest difference between the two periods' shares of values up to x, over all x (NULL if a period has
    no value). Equal values are counted before they are sorted, and the running shares are taken on the
    range-sorted counts, so no task or key holds a whole feature.
    """
    new = F.col(recent)
    long = df.select(new.alias("_new"), F.inline(F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("_v"))
                                                          for f in features])))
    sides = {"earlier": ~F.col("_new"), "recent": F.col("_new")}
    stats = long.groupBy("feature").agg(*[c for side, here in sides.items() for c in (
        F.count(F.when(here, F.col("_v"))).alias(f"{side}_count"), F.count_if(here).alias(f"_{side}_rows"),
        F.avg(F.when(here, F.col("_v"))).alias(f"{side}_mean"))])
    counts = long.where("_v is not null").groupBy("feature", "_v").agg(*[F.count_if(here).cast("double").alias(f"_{side}") for side, here in sides.items()])
    shares = keyed_prefix(counts, ["feature"], ["_v"], {"e": F.col("_earlier"), "r": F.col("_recent")})
    totals = stats.select("feature", "earlier_count", "recent_count")
    gap = F.abs(F.try_divide("e", "earlier_count") - F.try_divide("r", "recent_count"))
    # One row per feature.
    distance = shares.join(F.broadcast(totals), "feature").groupBy("feature").agg(F.max(gap).alias("ks_distance"))
    nulls = [(100.0 * F.try_divide(F.col(f"_{s}_rows") - F.col(f"{s}_count"), f"_{s}_rows")).alias(f"{s}_null_pct") for s in sides]
    return stats.join(distance, "feature", "left").select("feature", "earlier_count", "recent_count", *nulls, "earlier_mean", "recent_mean", "ks_distance")


def error_by_delay_band(df: DataFrame, y: str = TARGET, p: str = PRED) -> DataFrame:
    """Absolute-error mean, std and count per actual-delay band, worst first; empty bands last."""
    spark = df.sparkSession
    b = df.withColumn("_a", F.abs(F.col(y) - F.col(p))).withColumn(
        "delay_band", F.when((F.col(y) > -10) & (F.col(y) <= 20),
                             band_right_closed(y, DELAY_BAND_EDGES, DELAY_BAND_LABELS)))
    agg = b.where(F.col("delay_band").isNotNull()).groupBy("delay_band").agg(
        F.count(F.lit(1)).alias("count"), F.avg("_a").alias("mean_abs_error"),
        F.stddev_samp("_a").alias("std_abs_error"))
    bands = spark.createDataFrame([(x, i) for i, x in enumerate(DELAY_BAND_LABELS)], "delay_band string, _ord int")
    out = bands.join(agg, "delay_band", "left")
    return out.orderBy(F.col("mean_abs_error").desc_nulls_last(), "_ord").select(
        "delay_band", F.coalesce("count", F.lit(0)).cast("bigint").alias("count"), "mean_abs_error", "std_abs_error")


def worst_predictions(df: DataFrame, n: int = 10, y: str = TARGET, p: str = PRED) -> DataFrame:
    """The ``n`` largest absolute errors (ties by order id), ranked from 1."""
    a = df.withColumn("prediction_error_abs", F.abs(F.col(y) - F.col(p)))
    top = a.orderBy(F.col("prediction_error_abs").desc(), F.col("order_id").asc()).limit(n)
    w = Window.orderBy(F.col("prediction_error_abs").desc(), F.col("order_id").asc())
    # The ranking window runs over the n kept rows only.
    return top.select("order_id", F.col(y).alias("Delayed_time"), F.col(p).alias("Delayed_time_predicted"),
                      "prediction_error_abs", F.row_number().over(w).alias("rank"))


def error_profile(df: DataFrame, y: str = TARGET, p: str = PRED) -> DataFrame:
    """Count, mean, exact quantiles, std and the shares under 1 and 3 days of the absolute error."""
    a = df.withColumn("_a", F.abs(F.col(y) - F.col(p))).where(F.col("_a").isNotNull())
    agg = a.agg(F.count(F.lit(1)).alias("count"), F.avg("_a").alias("mean"), F.stddev_samp("_a").alias("std"),
                (F.avg(F.when(F.col("_a") < 1, 1.0).otherwise(0.0)) * 100).alias("pct_under_1"),
                (F.avg(F.when(F.col("_a") < 3, 1.0).otherwise(0.0)) * 100).alias("pct_under_3"))
    q = exact_quantiles(a, "_a", {"p25": 0.25, "p50": 0.5, "p75": 0.75, "p95": 0.95})
    lit = lambda k: F.lit(q[k]).cast("double")
    return agg.select("count", "mean", lit("p50").alias("median"), "std", lit("p25").alias("p25"),
                      lit("p50").alias("p50"), lit("p75").alias("p75"), lit("p95").alias("p95"),
                      "pct_under_1", "pct_under_3")


def prediction_bands(df: DataFrame, p: str = "predicted_delay_days") -> DataFrame:
    """Delay category and risk level of each prediction (bands closed on the right)."""
    return df.withColumns({
        "delay_category": band_right_closed(p, DELAY_CATEGORY_EDGES, DELAY_CATEGORY_LABELS),
        "risk_level": band_right_closed(p, RISK_EDGES, RISK_LABELS),
    })


def prediction_summary(df: DataFrame, p: str = "predicted_delay_days") -> DataFrame:
    """Count, mean, exact median, min and max of the predictions."""
    agg = df.agg(F.count(p).alias("total_predictions"), F.avg(p).alias("mean"),
                 F.min(p).cast("double").alias("min"), F.max(p).cast("double").alias("max"))
    med = exact_quantiles(df, p, {"m": 0.5})["m"]
    return agg.select("total_predictions", "mean", F.lit(med).cast("double").alias("median"), "min", "max")


def high_risk_summary(df: DataFrame, threshold: float = 5.0, p: str = "predicted_delay_days") -> DataFrame:
    """Number, mean and maximum of the predictions at or above the threshold (NULL mean and maximum if none)."""
    return df.where(F.col(p) >= threshold).agg(
        F.count(F.lit(1)).alias("orders"), F.avg(p).alias("mean"), F.max(p).alias("max"))


def high_risk_orders(df: DataFrame, threshold: float = 5.0, p: str = "predicted_delay_days") -> DataFrame:
    """Orders predicted at or above the threshold, ranked by prediction (ties by order id).

    The rank is a global position, computed on a range-sorted frame rather than with a
    single-partition window.
    """
    risky = df.where(F.col(p) >= threshold).select("order_id", p)
    ranked, _ = global_prefix(risky, [F.col(p).desc(), F.col("order_id").asc()])
    return ranked.select("order_id", F.col(p).alias("predicted_delay_days"),
                         (F.col("_row") + 1).cast("int").alias("rank"))


def seeded_sample(df: DataFrame, n: int, seed: int = 42, key: str = "order_id") -> DataFrame:
    """Exactly ``min(n, rows)`` rows chosen by a seeded hash of the key (a sampling operator).

    The rows kept are the ``n`` with the smallest hash, so the choice depends only on the
    key and the seed. Hashes are uniform on [0, 1), so a threshold a few standard
    deviations above ``n / rows`` keeps slightly more than ``n`` candidates; only those
    reach the final ordered ``limit``, whatever the number of partitions. The threshold
    is doubled in the rare case that too few rows pass it.
    """
    hashed = df.withColumn("_h", seeded_unit_hash(key, seed))
    total = hashed.count()
    if total <= n:
        return df
    frac = min(1.0, (n + 6 * n ** 0.5 + 10) / total)
    candidates = hashed.where(F.col("_h") < frac)
    while frac < 1.0 and candidates.count() < n:
        frac = min(1.0, frac * 2)
        candidates = hashed.where(F.col("_h") < frac)
    return candidates.orderBy("_h", key).limit(n).drop("_h")


def timeline_sample(df: DataFrame, n: int = 500, seed: int = 42, y: str = TARGET, p: str = PRED,
                    ts: str = "order_purchase_timestamp") -> DataFrame:
    """A seeded sample in purchase order with the sample's own R² on every row."""
    s = seeded_sample(df.select("order_id", ts, y, p), n, seed)
    w_all = Window.partitionBy()
    e = F.col(y) - F.col(p)
    sse = F.sum(e * e).over(w_all)
    mean = F.avg(y).over(w_all)
    out = s.withColumn("_sse", sse).withColumn("_m", mean)
    out = out.withColumn("_sst", F.sum((F.col(y) - F.col("_m")) ** 2).over(w_all))
    # The windows above run over the n sampled rows only.
    seq = F.row_number().over(Window.orderBy(ts, "order_id"))
    return out.select("order_id", seq.cast("int").alias("seq"), ts, F.col(y).alias("Delayed_time"),
                      F.col(p).alias("Delayed_time_predicted"),
                      F.when(F.col("_sst") > 0, F.lit(1.0) - F.col("_sse") / F.col("_sst")).alias("sample_r2"))


def metric_panel(metrics: dict[str, dict], spark) -> DataFrame:
    """Split metrics ``{split: {mae, rmse, r2}}`` as long (split, metric, value) rows for charts."""
    rows = [(split, m, float(v) if v is not None else None) for split, vals in metrics.items()
            for m, v in vals.items() if m in ("mae", "rmse", "r2")]
    return spark.createDataFrame(rows, "split string, metric string, value double")


def leaderboard_panel(board: DataFrame) -> DataFrame:
    """Cross-validated mean and std of each test metric per model, as long rows for charts."""
    parts = [board.select("model_name", F.lit(m).alias("metric"), F.col(f"test_{m}_mean").alias("mean"),
                          F.col(f"test_{m}_std").alias("std")) for m in ("mae", "rmse", "r2")]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
