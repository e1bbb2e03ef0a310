"""Report jobs over master orders that need no prediction: KPIs, SLA, charts, trends, run history."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from latetrack.operators import charts, kpis, runs, sla
from latetrack.operators.evaluation import seeded_sample
from latetrack.operators.orders import TARGET, first_items, first_payments, first_reviews, master_orders
from latetrack.operators.ordering import exact_quantiles
from latetrack.plans.sql import FIRST_ITEM_CTE, FIRST_PAYMENT_CTE, MASTER_CTE
from latetrack.sources.tables import Tables


def _master(spark: SparkSession, tables_dir: str) -> DataFrame:
    return master_orders(Tables(spark, tables_dir).orders)


def late_rate_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total, late and on-time counts and rates over master orders."""
    return kpis.late_rate_kpis(_master(spark, tables_dir))


def late_delay_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How late the late orders are."""
    return kpis.late_delay_stats(_master(spark, tables_dir))


def late_rate_by_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten customer states with the highest late-delivery rate (a top-k report)."""
    t = Tables(spark, tables_dir)
    m = master_orders(t.orders).join(t.customers.select("customer_id", "customer_state"), "customer_id", "inner")
    return kpis.late_rate_by_group(m, "customer_state", top=10)


def late_rate_by_payment_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Late rate and mean delay per first-payment type, highest rate first."""
    t = Tables(spark, tables_dir)
    m = master_orders(t.orders).join(first_payments(t.payments).select("order_id", "payment_type"), "order_id")
    return kpis.late_rate_by_group(m, "payment_type")


def review_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean review score of late versus on-time orders."""
    t = Tables(spark, tables_dir)
    m = master_orders(t.orders).join(first_reviews(t.reviews).select("order_id", "review_score"), "order_id", "left")
    return kpis.review_impact(m)


def late_rate_by_price_band(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Late rate and mean delay per first-item price band, all bands kept."""
    t = Tables(spark, tables_dir)
    m = master_orders(t.orders).join(first_items(t.items).select("order_id", "price"), "order_id", "left")
    return kpis.late_rate_by_price_band(m)


def delay_statistics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean, std, min and max of the delay target."""
    return kpis.delay_statistics(_master(spark, tables_dir))


def target_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distribution profile of the delay target: moments, extremes, skew and exact quantiles."""
    from latetrack.operators.preparation import sample_skewness
    m = _master(spark, tables_dir).select(TARGET).checkpoint(eager=True)
    q = exact_quantiles(m, TARGET, {"p25": 0.25, "p50": 0.5, "p75": 0.75, "p90": 0.9, "p95": 0.95})
    agg = m.agg(F.count(F.lit(1)).alias("rows"), F.avg(TARGET).alias("mean"), F.stddev_samp(TARGET).alias("std"),
                F.min(TARGET).cast("bigint").alias("min"), F.max(TARGET).cast("bigint").alias("max"),
                sample_skewness(TARGET).alias("skew"), F.count_if(F.col(TARGET).isNull()).alias("nulls"))
    lit = lambda k: F.lit(q[k]).cast("double")
    return agg.select("rows", "mean", lit("p50").alias("median"), "std", "min", "max", "skew", "nulls",
                      *[lit(k).alias(k) for k in ("p25", "p50", "p75", "p90", "p95")])


def monthly_delivery_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly volume, lateness and promised lead time by purchase month."""
    return kpis.monthly_delivery_trend(_master(spark, tables_dir))


def _sla(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sla.order_sla(_master(spark, tables_dir), prediction=None)


def sla_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SLA compliance summary over delivered master orders."""
    return sla.sla_summary(_sla(spark, tables_dir).checkpoint(eager=True))


def sla_violation_severity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SLA violations per band of days late."""
    return sla.violation_severity(_sla(spark, tables_dir))


def box_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Box-plot statistics of promised and real delivery times."""
    s = _sla(spark, tables_dir).select("sla_promised_days", "delivery_time_real_days").checkpoint(eager=True)
    return charts.box_summary(s, {"promised": "sla_promised_days", "real": "delivery_time_real_days"})


def delay_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sixty-bin histogram of SLA deviation with its mean and median."""
    s = _sla(spark, tables_dir).select("sla_deviation_days").checkpoint(eager=True)
    return charts.histogram(s, "sla_deviation_days", bins=60)


def fixed_size_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A reproducible sample of at most 5,000 master orders (a sampling operator)."""
    return seeded_sample(_master(spark, tables_dir).select("order_id", TARGET), 5000, seed=42)


def run_history_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Saved training-run metrics files parsed into one row per run and model."""
    return runs.run_history(Tables(spark, tables_dir).metrics_files)


def run_history_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run history of the final boosted model and the linear baseline during 2022."""
    h = runs.run_history(Tables(spark, tables_dir).metrics_files)
    return runs.filter_history(h, ["xgboost_final", "linear_regression"], date(2022, 1, 1), date(2022, 12, 31))


def run_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Test metrics per run time and model with the time as text."""
    return runs.run_comparison(runs.run_history(Tables(spark, tables_dir).metrics_files))


def latest_run_per_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The newest run of each model with its test metrics."""
    return runs.latest_run_per_model(runs.run_history(Tables(spark, tables_dir).metrics_files))


_LATE = "CASE WHEN Delayed_time > 0 THEN 1 ELSE 0 END"

LATE_RATE_KPIS_SQL = f"""
WITH {MASTER_CTE}
SELECT count(*) AS total_orders, CAST(sum({_LATE}) AS BIGINT) AS late_orders,
  CAST(count(*) - sum({_LATE}) AS BIGINT) AS on_time_orders, 100.0 * sum({_LATE}) / count(*) AS late_rate,
  100 - 100.0 * sum({_LATE}) / count(*) AS on_time_rate
FROM master
"""

LATE_DELAY_STATS_SQL = f"""
WITH {MASTER_CTE}
SELECT avg(Delayed_time) AS avg_delay_days, quantile_cont(Delayed_time, 0.5) AS median_delay_days,
  CAST(max(Delayed_time) AS DOUBLE) AS max_delay_days, CAST(min(Delayed_time) AS DOUBLE) AS min_delay_days,
  stddev_samp(Delayed_time) AS std_delay_days
FROM master WHERE Delayed_time > 0
"""

LATE_RATE_BY_STATE_SQL = f"""
WITH {MASTER_CTE},
g AS (SELECT c.customer_state, count(*) AS total_orders, CAST(sum({_LATE}) AS BIGINT) AS late_orders,
        round_even(sum({_LATE}) / count(*), 2) AS rate, round_even(avg(Delayed_time), 2) AS avg_delay
      FROM master m JOIN shop_customers c USING (customer_id) WHERE c.customer_state IS NOT NULL GROUP BY 1)
SELECT customer_state, total_orders, late_orders, rate * 100 AS late_rate, avg_delay
FROM g ORDER BY rate DESC, customer_state LIMIT 10
"""

LATE_RATE_BY_PAYMENT_TYPE_SQL = f"""
WITH {MASTER_CTE}, {FIRST_PAYMENT_CTE},
g AS (SELECT pay.payment_type, count(*) AS total_orders, CAST(sum({_LATE}) AS BIGINT) AS late_orders,
        round_even(sum({_LATE}) / count(*), 2) AS rate, round_even(avg(Delayed_time), 2) AS avg_delay
      FROM master m JOIN pay USING (order_id) WHERE pay.payment_type IS NOT NULL GROUP BY 1)
SELECT payment_type, total_orders, late_orders, rate * 100 AS late_rate, avg_delay FROM g
"""

REVIEW_IMPACT_SQL = f"""
WITH {MASTER_CTE},
rev AS (SELECT order_id, arg_min(review_score, review_id) AS review_score FROM order_reviews
        WHERE review_id IS NOT NULL GROUP BY 1),
a AS (SELECT coalesce(avg(CASE WHEN Delayed_time > 0 THEN review_score END), 0) AS l,
             coalesce(avg(CASE WHEN Delayed_time <= 0 THEN review_score END), 0) AS o,
             coalesce(avg(review_score), 0) AS a
      FROM master m LEFT JOIN rev USING (order_id))
SELECT l AS avg_review_late, o AS avg_review_on_time, a AS avg_review_overall, o - l AS review_impact FROM a
"""

LATE_RATE_BY_PRICE_BAND_SQL = f"""
WITH {MASTER_CTE}, {FIRST_ITEM_CTE},
b AS (SELECT m.Delayed_time, CASE WHEN fi.price <= 0 THEN NULL WHEN fi.price <= 50 THEN '0-50'
        WHEN fi.price <= 100 THEN '50-100' WHEN fi.price <= 200 THEN '100-200' WHEN fi.price <= 500 THEN '200-500'
        WHEN fi.price > 500 THEN '500+' END AS price_range
      FROM master m LEFT JOIN fi USING (order_id)),
g AS (SELECT price_range, count(*) AS n, sum({_LATE}) AS l, avg(Delayed_time) AS a FROM b
      WHERE price_range IS NOT NULL GROUP BY 1),
bands AS (SELECT * FROM (VALUES ('0-50'), ('50-100'), ('100-200'), ('200-500'), ('500+')) v(price_range))
SELECT bands.price_range, CAST(coalesce(n, 0) AS BIGINT) AS total_orders, CAST(coalesce(l, 0) AS BIGINT)
  AS late_orders, round_even(l / n, 2) * 100 AS late_rate, round_even(a, 2) AS avg_delay
FROM bands LEFT JOIN g USING (price_range)
"""

DELAY_STATISTICS_SQL = f"""
WITH {MASTER_CTE}
SELECT avg(Delayed_time) AS avg_delay, stddev_samp(Delayed_time) AS std_delay, min(Delayed_time) AS min_delay,
  max(Delayed_time) AS max_delay FROM master
"""

TARGET_PROFILE_SQL = f"""
WITH {MASTER_CTE}
SELECT count(*) AS rows, avg(Delayed_time) AS mean, quantile_cont(Delayed_time, 0.5) AS median,
  stddev_samp(Delayed_time) AS std, min(Delayed_time) AS min, max(Delayed_time) AS max,
  skewness(Delayed_time) AS skew, count(*) - count(Delayed_time) AS nulls,
  quantile_cont(Delayed_time, 0.25) AS p25, quantile_cont(Delayed_time, 0.5) AS p50,
  quantile_cont(Delayed_time, 0.75) AS p75, quantile_cont(Delayed_time, 0.9) AS p90,
  quantile_cont(Delayed_time, 0.95) AS p95
FROM master
"""

MONTHLY_DELIVERY_TREND_SQL = f"""
WITH {MASTER_CTE}
SELECT CAST(date_trunc('month', order_purchase_timestamp) AS DATE) AS month, count(*) AS orders,
  CAST(sum({_LATE}) AS BIGINT) AS late_orders, 100.0 * sum({_LATE}) / count(*) AS late_rate,
  avg(Delayed_time) AS avg_delay, quantile_cont(Delayed_time, 0.5) AS median_delay,
  avg(date_diff('microsecond', order_purchase_timestamp, order_estimated_delivery_date) / 86400000000.0)
    AS avg_promised_days
FROM master GROUP BY 1
"""

_SLA_CTE = f"""{MASTER_CTE},
s0 AS (SELECT m.*,
    date_diff('microsecond', order_approved_at, order_estimated_delivery_date) / 86400000000.0 AS promised,
    date_diff('microsecond', order_approved_at, order_delivered_customer_date) / 86400000000.0 AS real
  FROM master m),
s AS (SELECT *, real - promised AS dev,
  CASE WHEN real - promised <= 0 THEN 'On Time' WHEN real - promised > 0 THEN 'Violated' ELSE 'Unknown' END
    AS status FROM s0)
"""

SLA_SUMMARY_SQL = f"""
WITH {_SLA_CTE}
SELECT count(*) AS total_completed, count(*) FILTER (WHERE status = 'On Time') AS on_time_count,
  count(*) FILTER (WHERE status = 'Violated') AS violated_count,
  100.0 * count(*) FILTER (WHERE status = 'On Time') / count(*) AS on_time_rate,
  100.0 * count(*) FILTER (WHERE status = 'Violated') / count(*) AS violation_rate,
  avg(promised) AS avg_sla_promised, quantile_cont(promised, 0.5) AS median_sla_promised,
  avg(real) AS avg_delivery_real, quantile_cont(real, 0.5) AS median_delivery_real,
  avg(dev) AS avg_deviation, quantile_cont(dev, 0.5) AS median_deviation,
  coalesce(avg(dev) FILTER (WHERE dev > 0), 0) AS avg_violation_days,
  coalesce(max(dev) FILTER (WHERE dev > 0), 0) AS max_violation_days
FROM s WHERE order_delivered_customer_date IS NOT NULL
"""

SLA_VIOLATION_SEVERITY_SQL = f"""
WITH {_SLA_CTE},
b AS (SELECT CASE WHEN dev <= 1 THEN '0-1d' WHEN dev <= 3 THEN '1-3d' WHEN dev <= 7 THEN '3-7d'
        WHEN dev <= 14 THEN '7-14d' WHEN dev <= 30 THEN '14-30d' ELSE '>30d' END AS violation_range
      FROM s WHERE dev > 0),
bands AS (SELECT * FROM (VALUES ('0-1d'), ('1-3d'), ('3-7d'), ('7-14d'), ('14-30d'), ('>30d')) v(violation_range))
SELECT bands.violation_range, count(b.violation_range) AS violations
FROM bands LEFT JOIN b USING (violation_range) GROUP BY 1
"""

DELAY_HISTOGRAM_SQL = f"""
WITH {_SLA_CTE},
x AS (SELECT dev AS x FROM s WHERE dev IS NOT NULL),
st AS (SELECT min(x) AS lo, max(x) AS hi, (max(x) - min(x)) / 60 AS w, avg(x) AS mean,
         quantile_cont(x, 0.5) AS median FROM x),
b AS (SELECT CASE WHEN st.w > 0 THEN least(CAST(floor((x - st.lo) / st.w) AS INTEGER) + 1, 60) ELSE 1 END AS bin
      FROM x, st),
grid AS (SELECT CAST(range AS INTEGER) AS bin FROM range(1, 61))
SELECT grid.bin, st.lo + (grid.bin - 1) * st.w AS lower, st.lo + grid.bin * st.w AS upper,
  count(b.bin) AS count, st.mean, st.median
FROM grid CROSS JOIN st LEFT JOIN b ON b.bin = grid.bin
GROUP BY grid.bin, st.lo, st.w, st.mean, st.median
"""

_RUNS_CTE = r"""
f AS (SELECT file_name, content, try_strptime(regexp_extract(file_name, '^model_metrics_(\d{8}_\d{6})\.json$', 1),
        '%Y%m%d_%H%M%S') AS ts
      FROM metrics_files WHERE regexp_full_match(file_name, 'model_metrics_\d{8}_\d{6}\.json')),
j AS (SELECT file_name, ts, try_cast(content AS JSON) AS doc FROM f WHERE ts IS NOT NULL),
o AS (SELECT * FROM j WHERE doc IS NOT NULL AND json_type(doc) = 'OBJECT'),
e AS (SELECT file_name, ts, unnest(json_keys(doc)) AS model_name, doc FROM o),
v AS (SELECT file_name, ts, model_name, doc -> ('$."' || model_name || '"') AS val FROM e),
r AS (SELECT CAST(ts AS TIMESTAMP) AS timestamp, model_name,
    TRY_CAST(val -> '$.train.mae' ->> '$' AS DOUBLE) AS mae_train,
    TRY_CAST(val -> '$.train.rmse' ->> '$' AS DOUBLE) AS rmse_train,
    TRY_CAST(val -> '$.train.r2' ->> '$' AS DOUBLE) AS r2_train,
    TRY_CAST(val -> '$.test.mae' ->> '$' AS DOUBLE) AS mae_test,
    TRY_CAST(val -> '$.test.rmse' ->> '$' AS DOUBLE) AS rmse_test,
    TRY_CAST(val -> '$.test.r2' ->> '$' AS DOUBLE) AS r2_test, file_name AS filename
  FROM v WHERE json_type(val) = 'OBJECT'),
h AS (SELECT * FROM r WHERE coalesce(mae_train, rmse_train, r2_train, mae_test, rmse_test, r2_test) IS NOT NULL)
"""

RUN_HISTORY_LOAD_SQL = f"WITH {_RUNS_CTE} SELECT * FROM h"

RUN_HISTORY_FILTER_SQL = f"""WITH {_RUNS_CTE}
SELECT timestamp, model_name, mae_test, rmse_test, r2_test FROM h
WHERE model_name IN ('xgboost_final', 'linear_regression')
  AND CAST(timestamp AS DATE) BETWEEN DATE '2022-01-01' AND DATE '2022-12-31'
"""

RUN_COMPARISON_SQL = f"""WITH {_RUNS_CTE},
g AS (SELECT timestamp, model_name, arg_min(mae_test, filename) FILTER (WHERE mae_test IS NOT NULL) AS mae_test,
        arg_min(rmse_test, filename) FILTER (WHERE rmse_test IS NOT NULL) AS rmse_test,
        arg_min(r2_test, filename) FILTER (WHERE r2_test IS NOT NULL) AS r2_test
      FROM h GROUP BY 1, 2)
SELECT *, strftime(timestamp, '%Y-%m-%d %H:%M:%S') AS timestamp_str FROM g
WHERE coalesce(mae_test, rmse_test, r2_test) IS NOT NULL
"""

LATEST_RUN_PER_MODEL_SQL = f"""WITH {_RUNS_CTE},
k AS (SELECT *, row_number() OVER (PARTITION BY model_name ORDER BY timestamp DESC, filename) AS rn FROM h)
SELECT model_name, timestamp, mae_test, rmse_test, r2_test FROM k WHERE rn = 1
"""

FIXED_SIZE_SAMPLE_SQL = f"""
WITH {MASTER_CTE}
SELECT order_id, Delayed_time FROM master
ORDER BY ('0x' || substr(md5('42:' || order_id), 1, 8))::BIGINT, order_id LIMIT 5000
"""

BOX_SUMMARY_SQL = f"""
WITH {_SLA_CTE},
x AS (SELECT 'promised' AS series, promised AS x FROM s WHERE promised IS NOT NULL
      UNION ALL SELECT 'real', real FROM s WHERE real IS NOT NULL),
q AS (SELECT series, count(*) AS n, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median,
        quantile_cont(x, 0.75) AS q3, avg(x) AS mean FROM x GROUP BY 1),
w AS (SELECT q.series, min(x.x) FILTER (WHERE x.x >= q1 - 1.5 * (q3 - q1)) AS lw,
        max(x.x) FILTER (WHERE x.x <= q3 + 1.5 * (q3 - q1)) AS uw
      FROM q JOIN x USING (series) GROUP BY 1)
SELECT q.series, q.n, q1, median, q3, q3 - q1 AS iqr, lw AS lower_whisker, uw AS upper_whisker,
  (SELECT count(*) FROM x WHERE x.series = q.series AND (x.x < lw OR x.x > uw)) AS outliers, mean
FROM q JOIN w USING (series)
"""
