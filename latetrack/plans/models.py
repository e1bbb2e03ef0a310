"""Model jobs: importances, rank fusion, cross-validated comparison, tuning, final fit,
bundles, batch scoring, backtest and the whole training run.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from latetrack.operators import evaluation, models as mdl, preparation as prep
from latetrack.operators.cleaning import clean_products
from latetrack.operators.orders import (
    CANDIDATE_FEATURES, TARGET, candidate_frame, first_items, first_payments, unique_clean_orders,
)
from latetrack.plans import reporting
from latetrack.plans.training import prepare_training
from latetrack.session import new_run_dir
from latetrack.sources.tables import Tables

MIN_TRAIN_ROWS = 100
FINAL_PARAMS = {"n_estimators": 100, "max_depth": 6, "learning_rate": 0.1, "subsample": 0.8, "colsample": 0.8}
# Numbers of trees that the tuning jobs choose from. Hundreds of trees, the search's own default, suit
# a night's run: even on a thousand orders a deep tree takes about a second.
SEARCH_TREES = (20, 60)


def training_frame(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Master orders with the eight zero-filled candidate features and the label, materialised."""
    t = Tables(spark, tables_dir)
    c = candidate_frame(t.orders, t.items, t.products, t.payments)
    return mdl.zero_filled(c, CANDIDATE_FEATURES).checkpoint(eager=True)


def forest_importance_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Random-forest importance of each candidate feature for the delay, ranked."""
    data = mdl.assemble(training_frame(spark, tables_dir), CANDIDATE_FEATURES)
    model = mdl.forest().fit(data)
    return prep.rank_table(mdl.importances(model, CANDIDATE_FEATURES), "importance", spark)


# Order-level features that are known when an order is placed or shipped; the delivery
# outcome and anything derived from it are left out. Seller history is point in time
# (outcomes delivered before the purchase), so it carries no future information.
FUSION_FEATURES = CANDIDATE_FEATURES + [
    "purchase_hour", "purchase_quarter", "is_weekend_purchase", "is_night_purchase", "is_holiday_season",
    "days_to_approve", "days_to_carrier", "estimated_delivery_days", "days_in_transit_estimated",
    "order_item_count", "num_sellers", "total_weight", "total_volume", "avg_product_price",
    "num_unique_categories", "freight_per_item", "weight_per_item", "volume_per_item", "items_per_seller",
    "freight_ratio", "avg_shipping_cost_per_kg", "is_multi_category_order", "is_heavy_order",
    "is_expensive_order", "shipping_distance_km", "same_state", "is_interstate", "num_payment_methods",
    "payment_delay_risk", "has_multiple_payment_methods", "installment_ratio", "is_high_value_order",
    "num_previous_orders", "customer_city_order_count",
    "distance_per_estimated_day", "items_per_estimated_day", "freight_per_estimated_day", "price_per_weight",
    "prior_orders", "prior_avg_delay", "prior_std_delay", "prior_late_rate",
]


def fusion_frame(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Master orders with the candidate features and the feature-table columns."""
    from latetrack.operators.history import point_in_time_seller_history
    from latetrack.operators.orders import master_orders
    from latetrack.plans.features import build_features_table
    t = Tables(spark, tables_dir)
    base = candidate_frame(t.orders, t.items, t.products, t.payments)
    feats = build_features_table(t)
    extra = [c for c in FUSION_FEATURES if c not in CANDIDATE_FEATURES]
    table_cols = feats.select("order_id", *[c for c in extra if c in feats.columns])
    sold = master_orders(t.orders).join(first_items(t.items).select("order_id", "seller_id"), "order_id")
    history = point_in_time_seller_history(sold).drop("seller_id")
    return base.join(table_cols, "order_id", "left").join(history, "order_id", "left").checkpoint(eager=True)


def rank_fusion(df: DataFrame, features: list[str], threshold: float = 0.003, top_n: int = 30) -> DataFrame:
    """Union of correlation-kept, top-N mutual information and top-N forest features; capped at N by mean rank."""
    spark = df.sparkSession
    corr = prep.correlation_ranking(df, features, zero_fill=True)
    corr_rank = {f: i for i, (f, _) in enumerate(corr)}
    mi_rows = prep.mutual_information(df, features).collect()
    mi = sorted([(r["feature"], r["mutual_information"]) for r in mi_rows], key=lambda p: (-(p[1] or 0), p[0]))
    mi_rank = {f: i for i, (f, _) in enumerate(mi)}
    data = mdl.assemble(mdl.zero_filled(df, features), features)
    imp = sorted(mdl.importances(mdl.forest().fit(data), features), key=lambda p: (-p[1], p[0]))
    rf_rank = {f: i for i, (f, _) in enumerate(imp)}
    chosen = ({f for f, c in corr if c is not None and c >= threshold}
              | {f for f, _ in mi[:top_n]} | {f for f, _ in imp[:top_n]})
    mean_rank = {f: (corr_rank[f] + mi_rank.get(f, len(features)) + rf_rank[f]) / 3 for f in features}
    selected = set(sorted(chosen, key=lambda f: (mean_rank[f], f))[:top_n])
    rows = [(f, dict(corr)[f], corr_rank[f], dict(mi).get(f), mi_rank.get(f), dict(imp)[f], rf_rank[f],
             mean_rank[f], f in selected) for f in features]
    return spark.createDataFrame(rows, "feature string, abs_corr double, corr_rank int, mutual_information double, "
                                       "mi_rank int, importance double, rf_rank int, mean_rank double, "
                                       "selected boolean").orderBy("mean_rank", "feature")


def feature_rank_fusion(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The selected feature set from fused correlation, mutual-information and forest ranks."""
    return rank_fusion(fusion_frame(spark, tables_dir), FUSION_FEATURES)


def model_cv_leaderboard(spark: SparkSession, tables_dir: str, report_dir: str | None = None) -> DataFrame:
    """Five-fold CV of four regressors; ranked leaderboard written as a run-stamped report."""
    data = training_frame(spark, tables_dir)
    folds = mdl.cross_validate(data, CANDIDATE_FEATURES, mdl.regressor_factories(data))
    board = mdl.leaderboard(spark, folds).checkpoint(eager=True)
    out_dir = report_dir or new_run_dir(spark, "reports")
    stamp = reporting.run_stamp()
    reporting.write_report(board, out_dir, "model_comparison", stamp)
    reporting.write_report(evaluation.leaderboard_panel(board), out_dir, "model_comparison_panel", stamp)
    best = mdl.best_models(board)
    reporting.write_report(spark.createDataFrame([(k, v) for k, v in best.items()], "criterion string, model string"),
                           out_dir, "best_models", stamp)
    return board


def hyperparameter_search(spark: SparkSession, tables_dir: str, n_trials: int = 50,
                          trees: tuple[int, int] = SEARCH_TREES) -> DataFrame:
    """Seeded search of boosted-tree settings by successive halving; the best trial by validation R² is flagged."""
    trials = mdl.halving_search(training_frame(spark, tables_dir), CANDIDATE_FEATURES, n_trials, trees=trees)
    columns = {"trial": "int", "max_trees": "int", "trees_fitted": "int", "n_estimators": "int", "max_depth": "int",
               "learning_rate": "double", "subsample": "double", "colsample": "double", "min_child_weight": "int",
               "gamma": "double", "val_r2": "double", "val_mae": "double", "fit_time": "double"}
    rows = [(*[t[c] for c in columns], t is trials[0]) for t in trials]
    return spark.createDataFrame(rows, ", ".join(f"{c} {kind}" for c, kind in columns.items()) + ", best boolean")


def fit_final(data: DataFrame, params: dict | None = None, seed: int = 42,
              features: list[str] | None = None):
    """Fit boosted trees on train plus validation rows; metrics for all splits. The test split is only scored."""
    split = data.withColumn("_split", mdl.split_column(seed=seed)).checkpoint(eager=True)
    model = mdl.fit_pipeline(split.where(F.col("_split") != "test"), features or CANDIDATE_FEATURES,
                             mdl.gbt({**FINAL_PARAMS, **(params or {})}, seed))
    scored = model.transform(split)
    return model, scored, mdl.metrics_by(scored, "_split")


def _scored_output(scored: DataFrame) -> DataFrame:
    return scored.select("order_id", TARGET, F.col("prediction").alias("Delayed_time_predicted")).withColumn(
        "prediction_error", F.col(TARGET) - F.col("Delayed_time_predicted")).withColumn(
        "prediction_error_abs", F.abs(F.col("prediction_error")))


def train_and_save(spark: SparkSession, tables_dir: str, models_dir: str, report_dir: str, params=None,
                   data: DataFrame | None = None, features: list[str] | None = None):
    """Final fit, bundle save and run-stamped metrics file; ``None`` below the minimum row count."""
    data = training_frame(spark, tables_dir) if data is None else data
    features = features or CANDIDATE_FEATURES
    if data.limit(MIN_TRAIN_ROWS).count() < MIN_TRAIN_ROWS:
        return None
    model, scored, metrics = fit_final(data, params, features=features)
    stamp = reporting.run_stamp()
    path = mdl.save_bundle(spark, model, models_dir, features, metrics, "boosted_trees", stamp)
    doc = {"boosted_trees_final": {"train": metrics.get("train"), "validation": metrics.get("validation"),
                                   "test": metrics.get("test"), "n_features": len(features),
                                   "best_params": params or FINAL_PARAMS}, "timestamp": stamp}
    spark.createDataFrame([(f"model_metrics_{stamp}.json", json.dumps(doc))], "file_name string, content string") \
        .coalesce(1).write.mode("overwrite").json(f"{report_dir}/model_metrics_{stamp}")
    reporting.write_report(evaluation.metric_panel(metrics, spark), report_dir, "model_performance_panel", stamp)
    return model, scored, metrics, path


def final_model_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every master order scored by the final boosted-tree model, with its residual."""
    run = new_run_dir(spark, "train")
    out = train_and_save(spark, tables_dir, f"{run}/models", f"{run}/reports")
    if out is None:
        return spark.createDataFrame([], "order_id string, Delayed_time bigint, Delayed_time_predicted double, "
                                         "prediction_error double, prediction_error_abs double")
    return _scored_output(out[1])


def feature_importance_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The final model's feature importances, ranked, with top 5, 10 and 20 views."""
    run = new_run_dir(spark, "train")
    model, _, _ = fit_final(training_frame(spark, tables_dir))
    ranked = prep.rank_table(mdl.importances(model, CANDIDATE_FEATURES), "importance", spark).withColumns({
        "in_top5": F.col("rank") <= 5, "in_top10": F.col("rank") <= 10, "in_top20": F.col("rank") <= 20})
    reporting.write_report(ranked, f"{run}/reports", "feature_importance")
    return ranked


def model_bundle_save(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Save the final model bundle, load the newest one back and confirm identical predictions."""
    run = new_run_dir(spark, "train")
    out = train_and_save(spark, tables_dir, f"{run}/models", f"{run}/reports")
    if out is None:
        raise ValueError("too few orders to train a model")
    model, scored, metrics, _ = out
    loaded, info = mdl.load_latest_bundle(spark, f"{run}/models")
    again = loaded.transform(scored.drop("prediction", mdl.FEATURES_COL)).select(
        "order_id", F.col("prediction").alias("_p2"))
    diff = scored.select("order_id", "prediction").join(again, "order_id").agg(
        F.max(F.abs(F.col("prediction") - F.col("_p2")))).collect()[0][0]
    test = info["metrics"].get("test") or {}
    return spark.createDataFrame(
        [(info["path"], info["model_type"], info["saved_at"], info["features"], test.get("mae"), test.get("rmse"),
          test.get("r2"), float(diff or 0.0))],
        "model_path string, model_type string, saved_at string, features array<string>, test_mae double, "
        "test_rmse double, test_r2 double, max_prediction_change double")


def tuning_gain_report(spark: SparkSession, tables_dir: str, n_trials: int = 5) -> DataFrame:
    """Baseline CV boosted-tree metrics against the tuned, refitted model's test metrics."""
    data = training_frame(spark, tables_dir)
    folds = mdl.cross_validate(data, CANDIDATE_FEATURES,
                               {"boosted_trees": mdl.regressor_factories(data)["boosted_trees"]})
    base = mdl.leaderboard(spark, folds).collect()[0]
    best = mdl.halving_search(data, CANDIDATE_FEATURES, n_trials, trees=SEARCH_TREES)[0]
    _, _, metrics = fit_final(data, best)
    test = metrics["test"]
    rows = [("mae", base["test_mae_mean"], test["mae"]), ("rmse", base["test_rmse_mean"], test["rmse"]),
            ("r2", base["test_r2_mean"], test["r2"])]
    df = spark.createDataFrame(rows, "metric string, baseline double, tuned double")
    gain = (F.when(F.col("metric") == "r2", F.col("tuned") - F.col("baseline"))
            .otherwise(F.col("baseline") - F.col("tuned")) * 100.0)
    return df.withColumn("gain_pct", F.when(F.col("baseline") != 0, gain / F.col("baseline")))


OPEN_EXCLUDED_STATUSES = ("delivered", "canceled", "unavailable")


def open_orders_features(t: Tables) -> DataFrame:
    """Open orders (not delivered, canceled or unavailable), one per id, with the model's inputs."""
    o = t.orders.where(~F.col("order_status").isin(*OPEN_EXCLUDED_STATUSES) & F.col("order_id").isNotNull())
    o = o.select("order_id").dropDuplicates(["order_id"])
    fi = first_items(t.items).select("order_id", "product_id", "price", "freight_value")
    prod = clean_products(t.products).select("product_id", "product_weight_g", "product_length_cm",
                                             "product_height_cm", "product_width_cm")
    pay = first_payments(t.payments).select("order_id", "payment_value", "payment_installments")
    return o.join(fi, "order_id", "left").join(prod, "product_id", "left").join(pay, "order_id", "left")


def score_orders(spark: SparkSession, orders: DataFrame, models_dir: str) -> tuple[DataFrame, DataFrame]:
    """Score rows with the newest bundle; also report how many values of each feature were filled with 0."""
    model, info = mdl.load_latest_bundle(spark, models_dir)
    feats = info["features"]
    missing = orders.agg(*[(F.count_if(F.col(f).isNull() | F.isnan(F.col(f).cast("double"))
                                       | (F.abs(F.col(f).cast("double")) == float("inf")))
                            if f in orders.columns else F.count(F.lit(1))).alias(f) for f in feats]).collect()[0]
    filled = spark.createDataFrame([(f, f in orders.columns, int(missing[f])) for f in feats],
                                   "feature string, present boolean, filled_with_zero bigint")
    ready = mdl.zero_filled(orders, feats, y=None)
    scored = model.transform(ready).select("order_id", F.col("prediction").alias("predicted_delay_days"))
    return evaluation.prediction_bands(scored), filled


def batch_scoring(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train and save a model, then score open orders with the newest bundle and band the predictions."""
    run = new_run_dir(spark, "score")
    if train_and_save(spark, tables_dir, f"{run}/models", f"{run}/reports") is None:
        raise ValueError("too few orders to train a model")
    scored, filled = score_orders(spark, open_orders_features(Tables(spark, tables_dir)), f"{run}/models")
    scored.write.mode("overwrite").parquet(f"{run}/scored")
    out = spark.read.parquet(f"{run}/scored")
    reporting.write_report(filled, f"{run}/reports", "filled_features")
    reporting.write_report(evaluation.prediction_summary(out), f"{run}/reports", "prediction_summary")
    reporting.high_risk_report(out, f"{run}/reports")
    return out.select("order_id", "predicted_delay_days", "delay_category", "risk_level")


def backtest(spark: SparkSession, tables_dir: str, report_dir: str | None = None, months: int = 3) -> DataFrame:
    """Train on orders purchased before the last ``months`` months and validate on those months."""
    start = evaluation.holdout_start(unique_clean_orders(Tables(spark, tables_dir).orders), months)
    return backtest_frame(training_frame(spark, tables_dir), CANDIDATE_FEATURES, start, report_dir)


def backtest_frame(data: DataFrame, features: list[str], start: Column, report_dir: str | None = None,
                   params: dict | None = None) -> DataFrame:
    """Hold out the orders purchased from ``start`` on, fit on the rest and report the errors."""
    ts = F.col("order_purchase_timestamp")
    earlier = data.where(ts < start)
    holdout = data.where(ts >= start)
    model, _, metrics = fit_final(earlier, params, features=features)
    scored = model.transform(holdout).withColumnRenamed("prediction", "Delayed_time_predicted")
    scored = scored.drop(mdl.FEATURES_COL).checkpoint(eager=True)
    tables = reporting.backtest_tables(scored, report_dir)
    return reporting.degradation(tables["backtest_metrics"], metrics.get("test") or {})


def backtest_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hold-out error metrics of the last three months and their degradation against the test split."""
    return backtest(spark, tables_dir, new_run_dir(spark, "backtest") + "/reports")


def training_run_end_to_end(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Master table, features, selection, comparison, tuning, final fit, reports, publish and backtest.

    The models of this run use the fused selection of order-level features (including
    point-in-time seller history). Returns one row per stage with its row count or
    headline metric.
    """
    from latetrack.plans.features import publish_features_table
    from latetrack.plans.orders import publish_master_table
    run = new_run_dir(spark, "training")
    gold, reports_dir, models_dir = f"{run}/gold", f"{run}/reports", f"{run}/models"
    stages = []
    master, summary = publish_master_table(spark, tables_dir, gold)
    stages.append(("master_table", float(summary["rows"]), "rows"))
    feats, _ = publish_features_table(spark, tables_dir, gold)
    stages.append(("features_table", float(feats.count()), "rows"))
    frame = fusion_frame(spark, tables_dir)
    # Selection, comparison and tuning never see the months that the backtest judges.
    start = evaluation.holdout_start(unique_clean_orders(Tables(spark, tables_dir).orders))
    earlier = F.col("order_purchase_timestamp") < start
    fusion = rank_fusion(frame.where(earlier), FUSION_FEATURES).checkpoint(eager=True)
    reporting.write_report(fusion, reports_dir, "feature_selection")
    selected = [r["feature"] for r in fusion.where("selected").orderBy("mean_rank", "feature").collect()]
    stages.append(("selected_features", float(len(selected)), "features"))
    # What the preparation learns comes from the earlier months alone; it is saved for scoring.
    chosen = frame.select("order_id", "order_purchase_timestamp", TARGET, *selected, (~earlier).alias("holdout"))
    prepared, fitted = prepare_training(chosen, selected, run)
    selected = fitted.features
    stages.append(("prepared_features", float(len(selected)), "features"))
    everything = mdl.zero_filled(prepared, selected).checkpoint(eager=True)
    data = everything.where(earlier)
    folds = mdl.cross_validate(data, selected, mdl.regressor_factories(data))
    board = mdl.leaderboard(spark, folds).checkpoint(eager=True)
    reporting.write_report(board, reports_dir, "model_comparison")
    stages.append(("cv_best_test_mae", float(board.first()["test_mae_mean"]), "days"))
    best = mdl.halving_search(data, selected, n_trials=5, trees=SEARCH_TREES)[0]
    stages.append(("search_best_val_r2", float(best["val_r2"] or 0.0), "r2"))
    out = train_and_save(spark, tables_dir, models_dir, reports_dir, best, data=data, features=selected)
    if out is not None:
        model, scored, metrics, _ = out
        stages.append(("final_test_mae", float(metrics["test"]["mae"]), "days"))
        ranked = prep.rank_table(mdl.importances(model, selected), "importance", spark)
        reporting.write_report(ranked, reports_dir, "feature_importance")
        s = _scored_output(scored).join(master.select("order_id", "review_score", "customer_state", "payment_type",
                                                      "price"), "order_id", "left")
        o = unique_clean_orders(Tables(spark, tables_dir).orders).select(
            "order_id", "order_purchase_timestamp", "order_approved_at", "order_estimated_delivery_date",
            "order_delivered_customer_date")
        s = s.join(o, "order_id", "left").checkpoint(eager=True)
        kpi = reporting.kpi_report(s, reports_dir)
        stages.append(("kpi_late_rate", float(kpi.where("kpi = 'late_rate'").first()["value"]), "pct"))
        reporting.sla_report(s, reports_dir)
        stages.append(("sla_report", 1.0, "written"))
    try:
        bt = backtest_frame(everything, selected, start, reports_dir, params=best).first()
        stages.append(("backtest_mae", float(bt["mae"]) if bt["mae"] is not None else None, "days"))
    except Exception as exc:
        stages.append(("backtest_failed", None, type(exc).__name__))
    return spark.createDataFrame(stages, "stage string, value double, unit string")
