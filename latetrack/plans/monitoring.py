"""Watching the delay model in use: drift of its inputs, monthly retraining, ranges around its predictions, and a review
of its features.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from datetime import datetime

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from latetrack.operators import models as mdl, preparation as prep
from latetrack.operators.evaluation import distribution_distance, holdout_start, holdout_start_time
from latetrack.operators.history import ORDER_TIME, group_histories
from latetrack.operators.orders import CANDIDATE_FEATURES, TARGET, unique_clean_orders
from latetrack.operators.ordering import value_at_rank
from latetrack.plans import reporting
from latetrack.plans.models import FINAL_PARAMS, MIN_TRAIN_ROWS
from latetrack.plans.prep import encoded_categories
from latetrack.plans.sql import CANDIDATES_CTE
from latetrack.plans.training import GROUPS, HISTORY_FEATURES, HOLDOUT_CTE, candidate_orders, grouped_orders
from latetrack.session import new_run_dir, staged
from latetrack.sources.tables import Tables

DELIVERED = "order_delivered_customer_date"
SELECTED_FEATURES = 50
MIN_CORRELATION = 0.05
# Share of orders that a predicted range is meant to hold for, in tenths.
COVERED_TENTHS = 9


def feature_drift_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distance between the last three months and the time before, for the candidate features and the delay."""
    orders = candidate_orders(Tables(spark, tables_dir)).checkpoint(eager=True)
    return distribution_distance(orders, [*CANDIDATE_FEATURES, TARGET], "holdout")


def known_features(t: Tables) -> DataFrame:
    """Master orders with the candidate features and the delay records known at purchase, and ``holdout``."""
    records = group_histories(grouped_orders(t).checkpoint(eager=True), GROUPS)
    return candidate_orders(t).join(records, "order_id").checkpoint(eager=True)


def save_monthly_model(spark: SparkSession, model: PipelineModel, models_dir: str, features: list[str], cutoff: datetime, rows: int) -> str:
    """Store a model under the time before which its training orders had been delivered."""
    return mdl.save_bundle(spark, model, models_dir, features, {"train_rows": rows}, "boosted_trees", cutoff.strftime("%Y%m%d_%H%M%S"))


def monthly_retraining_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Error of a model retrained every month against one trained once, month by month of the hold-out.

    A month's model learns from the orders delivered before the month began, or before the hold-out if
    that is later, so it never sees an outcome that was not known yet. Months with the same cut-off share
    one model. Every model is saved under its cut-off.
    """
    features = [*HISTORY_FEATURES, *CANDIDATE_FEATURES]
    t = Tables(spark, tables_dir)
    data = mdl.zero_filled(known_features(t), features).checkpoint(eager=True)
    month = F.trunc(F.col(ORDER_TIME).cast("date"), "month")
    held = data.where("holdout").withColumn("month", month)
    months = [tuple(r) for r in held.groupBy("month").agg(F.count(F.lit(1))).orderBy("month").collect()]
    schema = ("month date, orders bigint, static_train_orders bigint, retrained_train_orders bigint, train_mae double, "
              "static_mae double, retrained_mae double, gain_pct double, degradation_pct double")
    if not months:
        return spark.createDataFrame([], schema)
    start = holdout_start_time(unique_clean_orders(t.orders))
    begins = {m: max(start, datetime(m.year, m.month, 1)) for m, _ in months}
    models_dir = new_run_dir(spark, "monthly") + "/models"

    def train(cutoff: datetime) -> tuple[int, PipelineModel | None, float | None]:
        known = data.where(F.col(DELIVERED) < F.lit(cutoff.isoformat(" ")).cast("timestamp_ntz"))
        rows = known.count()
        if rows < MIN_TRAIN_ROWS:
            return rows, None, None
        model = mdl.fit_pipeline(known, features, mdl.gbt(FINAL_PARAMS))
        save_monthly_model(spark, model, models_dir, features, cutoff, rows)
        return rows, model, mean_error(model, known)

    def mean_error(model: PipelineModel | None, rows: DataFrame) -> float | None:
        return model and model.transform(rows).agg(F.avg(F.abs(F.col(TARGET) - F.col("prediction")))).first()[0]

    cutoffs = sorted({start, *begins.values()})
    with ThreadPoolExecutor(max_workers=len(cutoffs)) as pool:
        trained = dict(zip(cutoffs, pool.map(train, cutoffs), strict=True))
    out = []
    for m, orders in months:
        (static_rows, static, _), (rows, model, train_mae) = trained[start], trained[begins[m]]
        own = held.where(F.col("month") == F.lit(m))
        static_mae, mae = mean_error(static, own), mean_error(model, own)
        gain = 100.0 * (static_mae - mae) / static_mae if static_mae and mae is not None else None
        decay = 100.0 * (mae - train_mae) / train_mae if train_mae and mae is not None else None
        out.append((m, orders, static_rows, rows, train_mae, static_mae, mae, gain, decay))
    return spark.createDataFrame(out, schema)


def margins_by_state(errors: DataFrame) -> DataFrame:
    """Margin that nine of ten prediction errors stay within, per state and, as state NULL, over all states.

    ``errors`` has ``customer_state`` and ``error``. The margin is the error at rank 0.9 (n + 1), rounded
    up: a new order from the same source then lies within it with a chance of at least 0.9. A group with
    fewer errors than that has none.
    """
    rank = F.ceil((F.col("n") + 1) * COVERED_TENTHS / 10)
    own = value_at_rank(errors, ["customer_state"], "error", rank, "margin").where("margin is not null")
    every = value_at_rank(errors.select(F.lit("all").alias("group"), "error"), ["group"], "error", rank, "margin")
    return own.select("customer_state", "margin").unionByName(every.select(F.lit(None).cast("string").alias("customer_state"), "margin"))


def with_intervals(scored: DataFrame, margins: DataFrame) -> DataFrame:
    """Add ``margin``, ``lower`` and ``upper`` to rows with ``customer_state`` and ``predicted_delay``."""
    every = margins.where("customer_state is null").first()
    margin = F.coalesce("margin", F.lit(every and every["margin"]).cast("double"))
    p = F.col("predicted_delay")
    return (scored.join(margins.where("customer_state is not null"), "customer_state", "left").withColumn("margin", F.when(p.isNotNull(), margin))
            .withColumns({"lower": p - F.col("margin"), "upper": p + F.col("margin")}))


def delay_prediction_intervals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted delays with a range meant to hold for nine of ten orders, tested on the last three months.

    The model learns from orders delivered more than six months before the last purchase. Its errors on
    the three months after that give the margins, which are saved beside the model for scoring.
    """
    features = [*HISTORY_FEATURES, *CANDIDATE_FEATURES]
    t = Tables(spark, tables_dir)
    clean = unique_clean_orders(t.orders)
    begin, start = (holdout_start(clean, months) for months in (6, 3))
    if start is None:
        return spark.createDataFrame([], "order_id string, part string, customer_state string, Delayed_time bigint, predicted_delay double, "
                                         "margin double, lower double, upper double, inside boolean")
    data = mdl.zero_filled(known_features(t), features).checkpoint(eager=True)
    states = clean.select("order_id", "customer_id").join(t.customers.select("customer_id", "customer_state"), "customer_id", "left")
    part = F.when(F.col("holdout"), "holdout").when((F.col(ORDER_TIME) >= begin) & (F.col(DELIVERED) < start), "calibration")
    rows = data.withColumn("part", part).where("part is not null").join(states.select("order_id", "customer_state"), "order_id")
    known = data.where(F.col(DELIVERED) < begin)
    model = mdl.fit_pipeline(known, features, mdl.gbt(FINAL_PARAMS)) if known.count() >= MIN_TRAIN_ROWS else None
    predicted = model.transform(rows).withColumnRenamed("prediction", "predicted_delay") if model else rows.withColumn(
        "predicted_delay", F.lit(None).cast("double"))
    error = F.abs(F.col(TARGET) - F.col("predicted_delay"))
    scored = predicted.select("order_id", "part", "customer_state", F.col(TARGET).cast("bigint").alias(TARGET), "predicted_delay",
                              error.alias("error")).checkpoint(eager=True)
    margins = margins_by_state(scored.where("part = 'calibration'")).checkpoint(eager=True)
    if model:
        path = mdl.save_bundle(spark, model, new_run_dir(spark, "intervals") + "/models", features, {}, "boosted_trees", reporting.run_stamp())
        margins.write.parquet(f"{path}/margins")
    return with_intervals(scored, margins).select("order_id", "part", "customer_state", TARGET, "predicted_delay", "margin", "lower", "upper",
                                                  (F.col("error") <= F.col("margin")).alias("inside"))


def feature_selection_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every candidate's fused rank and selection beside its nulls, spread and correlation, before the hold-out.

    Candidates are the delay records known at purchase, the eight order features, and one indicator per
    category value. Correlation, mutual information and forest importance each give a rank.
    """
    t = Tables(spark, tables_dir)
    orders = known_features(t)
    indicators = encoded_categories(t).select("order_id", "indicator").checkpoint(eager=True)
    names = [r[0] for r in indicators.select("indicator").distinct().orderBy("indicator").collect()]
    if names:
        flags = indicators.groupBy("order_id").agg(F.collect_set("indicator").alias("_set"))
        orders = orders.join(flags, "order_id", "left").select("*", *[
            F.coalesce(F.array_contains("_set", n), F.lit(False)).cast("int").alias(n) for n in names]).drop("_set")
    return selection_report(staged(orders.where("not holdout"), "selection"), [*HISTORY_FEATURES, *CANDIDATE_FEATURES, *names])


def selection_report(df: DataFrame, features: list[str], top: int = SELECTED_FEATURES, min_corr: float = MIN_CORRELATION) -> DataFrame:
    """Profile and ranks of ``features``; the ``top`` best mean ranks among those any measure supports are selected."""
    schema = ("feature string, null_count bigint, null_pct double, std double, low_variance boolean, abs_corr double, corr_rank int, "
              "mi_rank int, forest_rank int, mean_rank double, selected boolean")
    total = df.count()
    filled = mdl.zero_filled(df, features)
    nulls = df.agg(*[F.count_if(F.col(f"`{f}`").isNull()).alias(f) for f in features]).first()
    spread = {r["feature"]: r for r in prep.low_variance(df, features).collect()}
    if total:
        corr = dict(prep.correlation_ranking(filled, features))
        shared = {r["feature"]: r["mutual_information"] for r in prep.mutual_information(filled, features).collect()}
        weight = dict(mdl.importances(mdl.forest().fit(mdl.assemble(filled, features)), features))
    else:
        corr = shared = weight = {}

    def ranks(score: dict[str, float | None]) -> dict[str, int]:
        order = sorted(features, key=lambda f: (score.get(f) is None, -(score.get(f) or 0.0), f))
        return {f: i for i, f in enumerate(order, 1)}

    by_corr, by_shared, by_weight = ranks({f: c and round(c, 9) for f, c in corr.items()}), ranks(shared), ranks(weight)
    mean = {f: (by_corr[f] + by_shared[f] + by_weight[f]) / 3 for f in features}
    backed = [f for f in features if (corr.get(f) or 0.0) >= min_corr or by_shared[f] <= top or by_weight[f] <= top]
    chosen = set(sorted(backed, key=lambda f: (mean[f], f))[:top])
    rows = [(f, nulls[f], 100.0 * nulls[f] / total if total else None, spread[f]["std"], spread[f]["dropped"], corr.get(f),
             by_corr[f], by_shared[f], by_weight[f], mean[f], f in chosen) for f in features]
    return df.sparkSession.createDataFrame(rows, schema)


FEATURE_DRIFT_REPORT_SQL = f"""
WITH {CANDIDATES_CTE}, {HOLDOUT_CTE},
x AS (SELECT c.*, CAST(c.Delayed_time AS DOUBLE) AS y, coalesce(m.order_purchase_timestamp >= (SELECT start FROM cut), false) AS recent
      FROM cand c JOIN master m USING (order_id)),
lv AS ({" UNION ALL ".join(f"SELECT '{f}' AS feature, recent, CASE WHEN NOT isnan({c}) THEN CAST({c} AS DOUBLE) END AS v FROM x"
                         for f, c in [*((f, f) for f in CANDIDATE_FEATURES), (TARGET, "y")])}),
s AS (SELECT feature, count(v) FILTER (NOT recent) AS earlier_count, count(v) FILTER (recent) AS recent_count,
        100.0 * (count(*) FILTER (NOT recent) - earlier_count) / nullif(count(*) FILTER (NOT recent), 0) AS earlier_null_pct,
        100.0 * (count(*) FILTER (recent) - recent_count) / nullif(count(*) FILTER (recent), 0) AS recent_null_pct,
        avg(v) FILTER (NOT recent) AS earlier_mean, avg(v) FILTER (recent) AS recent_mean FROM lv GROUP BY 1),
run AS (SELECT DISTINCT feature, v, count(*) FILTER (NOT recent) OVER w AS e, count(*) FILTER (recent) OVER w AS r
        FROM lv WHERE v IS NOT NULL WINDOW w AS (PARTITION BY feature ORDER BY v)),
ks AS (SELECT feature, max(abs(e / nullif(earlier_count, 0) - r / nullif(recent_count, 0))) AS ks_distance FROM run JOIN s USING (feature) GROUP BY 1)
SELECT feature, earlier_count, recent_count, earlier_null_pct, recent_null_pct, earlier_mean, recent_mean, ks_distance
FROM s LEFT JOIN ks USING (feature)
"""
