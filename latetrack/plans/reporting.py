"""Report jobs over a scored frame (actual delay plus a prediction), written as run-stamped files.

The scored frame can come from the trained model or from any other prediction; the
jobs only read the two columns and the order dates.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from latetrack.operators import charts, evaluation, kpis, sla
from latetrack.operators.evaluation import PRED
from latetrack.operators.orders import TARGET


def run_stamp() -> str:
    """UTC time stamp used in report file names, 'YYYYMMDD_HHMMSS'."""
    return datetime.now(timezone.utc).strftime("%Y%m%d_%H%M%S")


def write_report(df: DataFrame, report_dir: str, kind: str, stamp: str | None = None, bounded: bool = True) -> str:
    """Write a report table as one headered CSV folder ``<kind>_<stamp>``; returns its path.

    Tables with a bounded number of rows (metrics, bands, top-k) become a single file for
    readers; pass ``bounded=False`` for tables that grow with the orders, which keep one file per task.
    """
    path = f"{report_dir}/{kind}_{stamp or run_stamp()}"
    (df.coalesce(1) if bounded else df).write.mode("overwrite").option("header", True).csv(path)
    return path


def sla_report(scored: DataFrame, report_dir: str | None = None, prediction: str = PRED) -> DataFrame:
    """Per-order SLA, both summaries in long form, severity bands and chart tables; optionally written."""
    per_order = sla.order_sla(scored, prediction=prediction).checkpoint(eager=True)
    summary = sla.sla_summary(per_order)
    predicted = sla.predicted_sla_summary(per_order, prediction) if prediction in scored.columns else None
    long = sla.sla_metrics_long(summary, predicted)
    if report_dir:
        stamp = run_stamp()
        write_report(sla.format_sla_report(long), report_dir, "sla_report", stamp)
        write_report(sla.violation_severity(per_order), report_dir, "sla_violation_severity", stamp)
        write_report(charts.histogram(per_order, "sla_deviation_days", 60), report_dir, "sla_deviation_hist", stamp)
        write_report(charts.box_summary(per_order, {"promised": "sla_promised_days",
                                                    "real": "delivery_time_real_days",
                                                    "predicted": "delivery_time_predicted_days"}),
                     report_dir, "sla_box_summary", stamp)
    return long


def high_risk_report(scored: DataFrame, report_dir: str, threshold: float = 5.0) -> DataFrame:
    """Orders predicted at or above the threshold, highest first, written with their count, mean, maximum and top five."""
    stamp = run_stamp()
    ranked = evaluation.high_risk_orders(scored, threshold)
    write_report(ranked, report_dir, "high_risk_orders", stamp, bounded=False)
    write_report(ranked.where("rank <= 5"), report_dir, "high_risk_top", stamp)
    write_report(evaluation.high_risk_summary(scored, threshold), report_dir, "high_risk_summary", stamp)
    return ranked


def kpi_report(scored: DataFrame, report_dir: str | None = None, prediction: str = PRED) -> DataFrame:
    """The ten headline KPIs; with a folder, also the per-state, per-payment and per-price-band files."""
    summary = kpis.kpi_summary(scored, TARGET, prediction)
    if report_dir:
        stamp = run_stamp()
        write_report(summary, report_dir, "kpis_summary", stamp)
        if "customer_state" in scored.columns:
            write_report(kpis.late_rate_by_group(scored, "customer_state", top=10), report_dir, "kpis_state", stamp)
        if "payment_type" in scored.columns:
            write_report(kpis.late_rate_by_group(scored, "payment_type"), report_dir, "kpis_payment", stamp)
        if "price" in scored.columns:
            write_report(kpis.late_rate_by_price_band(scored), report_dir, "kpis_price", stamp)
    return summary


def backtest_tables(holdout: DataFrame, report_dir: str | None = None, prediction: str = PRED) -> dict[str, DataFrame]:
    """Metrics, error bands, errors by delay band, ten worst cases and error profile of a hold-out."""
    tables = {
        "backtest_metrics": evaluation.backtest_metrics(holdout, TARGET, prediction),
        "backtest_error_bands": evaluation.error_bands(holdout, TARGET, prediction),
        "error_by_delay_band": evaluation.error_by_delay_band(holdout, TARGET, prediction),
        "worst_predictions": evaluation.worst_predictions(holdout, 10, TARGET, prediction),
        "error_profile": evaluation.error_profile(holdout, TARGET, prediction),
    }
    if report_dir:
        stamp = run_stamp()
        for kind, df in tables.items():
            write_report(df, report_dir, kind, stamp)
    return tables


def degradation(backtest: DataFrame, test_metrics: dict) -> DataFrame:
    """Backtest metrics with ``(backtest - test) / test * 100`` for MAE, RMSE and R² (NULL when test is 0)."""
    cols = []
    for m in ("mae", "rmse", "r2"):
        t = test_metrics.get(m)
        cols.append(F.try_divide((F.col(m) - F.lit(t)) * 100.0, F.lit(t)).alias(f"{m}_degradation_pct")
                    if t not in (None, 0) else F.lit(None).cast("double").alias(f"{m}_degradation_pct"))
    return backtest.select("*", *cols)
