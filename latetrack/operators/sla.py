"""Service-level analysis: promised versus real (and predicted) delivery time from approval."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from latetrack.functions.expressions import band_right_closed, days_between
from latetrack.operators.ordering import column_quantiles, exact_quantiles

APPROVED = "order_approved_at"
PURCHASED = "order_purchase_timestamp"
ESTIMATED = "order_estimated_delivery_date"
DELIVERED = "order_delivered_customer_date"

# Violation severity bands in days late, open on the left and closed on the right.
SEVERITY_EDGES = [1, 3, 7, 14, 30]
SEVERITY_LABELS = ["0-1d", "1-3d", "3-7d", "7-14d", "14-30d", ">30d"]


def _status(dev):
    return F.when(dev <= 0, "On Time").when(dev > 0, "Violated").otherwise("Unknown")


def order_sla(df: DataFrame, prediction: str | None = "Delayed_time_predicted") -> DataFrame:
    """Per-order SLA columns; the clock starts at approval (at purchase if there is no approval column).

    With a prediction column, adds the predicted delivery date (estimate + prediction
    days) and the predicted SLA columns.
    """
    start = APPROVED if APPROVED in df.columns else PURCHASED
    out = df.withColumns({
        "sla_promised_days": days_between(start, ESTIMATED),
        "delivery_time_real_days": days_between(start, DELIVERED),
    }).withColumn("sla_deviation_days", F.col("delivery_time_real_days") - F.col("sla_promised_days"))
    out = out.withColumn("sla_status", _status(F.col("sla_deviation_days")))
    if prediction and prediction in df.columns:
        micros = F.round(F.col(prediction) * 86_400_000_000).cast("long")
        out = out.withColumn("predicted_delivery_date", F.timestamp_add("MICROSECOND", micros, F.col(ESTIMATED)))
        out = out.withColumn("delivery_time_predicted_days", days_between(start, "predicted_delivery_date"))
        out = out.withColumn("sla_deviation_predicted",
                             F.col("delivery_time_predicted_days") - F.col("sla_promised_days"))
        out = out.withColumns({
            "sla_status_predicted": _status(F.col("sla_deviation_predicted")),
            "prediction_error_sla": F.col("delivery_time_real_days") - F.col("delivery_time_predicted_days"),
        })
    return out


SLA_METRICS = [
    "total_completed", "on_time_count", "violated_count", "on_time_rate", "violation_rate",
    "avg_sla_promised", "median_sla_promised", "avg_delivery_real", "median_delivery_real",
    "avg_deviation", "median_deviation", "avg_violation_days", "max_violation_days",
]
PREDICTED_SLA_METRICS = [
    "total_with_predictions", "predicted_on_time_count", "predicted_violated_count",
    "predicted_on_time_rate", "predicted_violation_rate", "sla_classification_accuracy",
    "prediction_mae_sla", "prediction_rmse_sla", "avg_delivery_predicted", "median_delivery_predicted",
]


def sla_summary(sla: DataFrame) -> DataFrame:
    """Compliance over orders with a delivery date; 'Unknown' stays in the rate denominator."""
    done = sla.where(F.col(DELIVERED).isNotNull())
    dev = F.col("sla_deviation_days")
    agg = done.agg(
        F.count(F.lit(1)).alias("total_completed"),
        F.count_if(F.col("sla_status") == "On Time").alias("on_time_count"),
        F.count_if(F.col("sla_status") == "Violated").alias("violated_count"),
        F.avg("sla_promised_days").alias("avg_sla_promised"),
        F.avg("delivery_time_real_days").alias("avg_delivery_real"),
        F.avg(dev).alias("avg_deviation"),
        F.coalesce(F.avg(F.when(dev > 0, dev)), F.lit(0.0)).alias("avg_violation_days"),
        F.coalesce(F.max(F.when(dev > 0, dev)), F.lit(0.0)).alias("max_violation_days"),
    )
    q = column_quantiles(done, ["sla_promised_days", "delivery_time_real_days", "sla_deviation_days"], {"m": 0.5})
    meds = {"median_sla_promised": q["sla_promised_days"]["m"],
            "median_delivery_real": q["delivery_time_real_days"]["m"],
            "median_deviation": q["sla_deviation_days"]["m"]}
    t = F.col("total_completed")
    return agg.select(
        "total_completed", "on_time_count", "violated_count",
        F.try_divide(F.col("on_time_count") * 100.0, t).alias("on_time_rate"),
        F.try_divide(F.col("violated_count") * 100.0, t).alias("violation_rate"),
        "avg_sla_promised", F.lit(meds["median_sla_promised"]).cast("double").alias("median_sla_promised"),
        "avg_delivery_real", F.lit(meds["median_delivery_real"]).cast("double").alias("median_delivery_real"),
        "avg_deviation", F.lit(meds["median_deviation"]).cast("double").alias("median_deviation"),
        "avg_violation_days", "max_violation_days")


def predicted_sla_summary(sla: DataFrame, prediction: str = "Delayed_time_predicted") -> DataFrame:
    """How well predicted delivery times reproduce SLA outcomes (orders with a delivery and a prediction)."""
    done = sla.where(F.col(DELIVERED).isNotNull() & F.col(prediction).isNotNull())
    err = F.col("prediction_error_sla")
    agg = done.agg(
        F.count(F.lit(1)).alias("total_with_predictions"),
        F.count_if(F.col("sla_status_predicted") == "On Time").alias("predicted_on_time_count"),
        F.count_if(F.col("sla_status_predicted") == "Violated").alias("predicted_violated_count"),
        F.count_if(F.col("sla_status_predicted") == F.col("sla_status")).alias("_same"),
        F.avg(F.abs(err)).alias("prediction_mae_sla"),
        F.sqrt(F.avg(err * err)).alias("prediction_rmse_sla"),
        F.avg("delivery_time_predicted_days").alias("avg_delivery_predicted"),
    )
    med = exact_quantiles(done, "delivery_time_predicted_days", {"m": 0.5})["m"]
    t = F.col("total_with_predictions")
    return agg.select(
        "total_with_predictions", "predicted_on_time_count", "predicted_violated_count",
        F.try_divide(F.col("predicted_on_time_count") * 100.0, t).alias("predicted_on_time_rate"),
        F.try_divide(F.col("predicted_violated_count") * 100.0, t).alias("predicted_violation_rate"),
        F.try_divide(F.col("_same") * 100.0, t).alias("sla_classification_accuracy"),
        "prediction_mae_sla", "prediction_rmse_sla", "avg_delivery_predicted",
        F.lit(med).cast("double").alias("median_delivery_predicted"))


def violation_severity(sla: DataFrame) -> DataFrame:
    """Violations per band of days late; all six bands are kept."""
    spark = sla.sparkSession
    v = sla.where(F.col("sla_deviation_days") > 0).withColumn(
        "violation_range", band_right_closed("sla_deviation_days", SEVERITY_EDGES, SEVERITY_LABELS))
    agg = v.groupBy("violation_range").agg(F.count(F.lit(1)).alias("violations"))
    bands = spark.createDataFrame([(b, i) for i, b in enumerate(SEVERITY_LABELS)], "violation_range string, _ord int")
    return bands.join(agg, "violation_range", "left").orderBy("_ord").select(
        "violation_range", F.coalesce("violations", F.lit(0)).cast("bigint").alias("violations"))


def sla_metrics_long(summary: DataFrame, predicted: DataFrame | None) -> DataFrame:
    """Both summaries as (section, metric, value) rows in the documented metric order."""
    parts = [summary.select(F.lit("sla").alias("section"), F.inline(F.array(*[
        F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value"), F.lit(i).alias("_ord"))
        for i, m in enumerate(SLA_METRICS)])))]
    if predicted is not None:
        parts.append(predicted.select(F.lit("prediction").alias("section"), F.inline(F.array(*[
            F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value"),
                     F.lit(100 + i).alias("_ord"))
            for i, m in enumerate(PREDICTED_SLA_METRICS)]))))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.orderBy("_ord").select("section", "metric", "value")


def format_sla_report(long: DataFrame) -> DataFrame:
    """Display text per metric: counts with separators, rates with '%', days with two decimals."""
    m = F.col("metric")
    is_count = m.endswith("_count") | m.startswith("total_")
    is_rate = m.endswith("_rate") | (m == "sla_classification_accuracy")
    text = (F.when(is_count, F.format_number(F.col("value"), 0))
            .when(is_rate, F.concat(F.format_string("%.2f", F.col("value")), F.lit("%")))
            .otherwise(F.format_string("%.2f", F.col("value"))))
    return long.withColumn("display", text)
