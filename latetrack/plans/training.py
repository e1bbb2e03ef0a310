"""Training data without leaks: what was known of each order's groups at purchase, and the prepared inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from latetrack.operators.cleaning import clean_products
from latetrack.operators.evaluation import holdout_start
from latetrack.operators.history import ORDER_TIME, group_histories, route_column
from latetrack.operators.orders import CANDIDATE_FEATURES, TARGET, candidate_frame, first_items, master_orders, unique_clean_orders
from latetrack.operators.prepared import PREPARED_TARGET, Preparation, fit_preparation
from latetrack.plans.sql import CANDIDATES_CTE, CLEAN_PRODUCTS_CTE, FIRST_ITEM_CTE, MASTER_CTE
from latetrack.session import new_run_dir
from latetrack.sources.tables import Tables

GROUPS = ["seller", "seller_state", "category", "customer_state", "route", "global"]
HISTORY_FEATURES = [f"{g}_prior_{c}" for g in GROUPS for c in ("orders", "avg_delay", "late_rate")]


def with_holdout(t: Tables, df: DataFrame) -> DataFrame:
    """Mark orders purchased in the last three months of all clean orders; false without a purchase time."""
    start = holdout_start(unique_clean_orders(t.orders, t.cleaned))
    recent = F.lit(False) if start is None else F.coalesce(F.col(ORDER_TIME) >= start, F.lit(False))
    return df.withColumn("holdout", recent)


def grouped_orders(t: Tables) -> DataFrame:
    """Master orders with the value of every grouping that delay history is kept for, and ``holdout``."""
    items = first_items(t.items).select("order_id", "product_id", F.col("seller_id").alias("seller"))
    products = clean_products(t.products).select("product_id", F.col("product_category_name").alias("category"))
    sellers = t.sellers.select(F.col("seller_id").alias("seller"), "seller_state")
    orders = (master_orders(t.orders, cleaned=t.cleaned)
              .join(items, "order_id", "left").join(products, "product_id", "left").join(sellers, "seller", "left")
              .join(t.customers.select("customer_id", "customer_state"), "customer_id", "left"))
    return with_holdout(t, orders).select(
        "order_id", ORDER_TIME, "order_delivered_customer_date", TARGET, "holdout", "seller", "seller_state", "category",
        "customer_state", route_column().alias("route"), F.lit("all").alias("global"))


def candidate_orders(t: Tables) -> DataFrame:
    """Master orders with the eight candidate features and ``holdout``; NaN in the exports counts as NULL."""
    def plain(df: DataFrame) -> DataFrame:
        return df.select(*[F.when(~F.isnan(c), F.col(c)).alias(c) if kind in ("double", "float") else F.col(c) for c, kind in df.dtypes])

    return with_holdout(t, candidate_frame(t.orders, plain(t.items), plain(t.products), plain(t.payments)))


def publish_training_set(t: Tables, gold_dir: str) -> DataFrame:
    """Replace ``gold/training_set``: label, hold-out mark and point-in-time delay records of every master order."""
    orders = grouped_orders(t).checkpoint(eager=True)
    table = orders.select("order_id", TARGET, "holdout").join(group_histories(orders, GROUPS), "order_id")
    table.write.mode("overwrite").parquet(f"{gold_dir}/training_set")
    return t.spark.read.parquet(f"{gold_dir}/training_set")


def point_in_time_training_set(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the leak-free training table into a fresh gold folder and return its rows."""
    return publish_training_set(Tables(spark, tables_dir), new_run_dir(spark, "gold") + "/gold")


def prepare_training(orders: DataFrame, features: list[str], save_dir: str) -> tuple[DataFrame, Preparation]:
    """Fit the preparation on the orders before the hold-out, save it with its report, and apply it to all."""
    fitted = fit_preparation(orders.where(~F.col("holdout")), features)
    fitted.save(f"{save_dir}/preparation")
    fitted.report(orders.sparkSession).coalesce(1).write.mode("overwrite").csv(f"{save_dir}/preparation_report", header=True)
    return fitted.apply(orders), fitted


def prepared_training_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The prepared model inputs, one row per master order and feature, with the order's target."""
    orders = candidate_orders(Tables(spark, tables_dir)).checkpoint(eager=True)
    ready, fitted = prepare_training(orders, CANDIDATE_FEATURES, new_run_dir(spark, "prepared"))
    if not fitted.features:
        return spark.createDataFrame([], "order_id string, feature string, value double, target double")
    cells = F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).alias("value")) for f in fitted.features])
    return ready.select("order_id", PREPARED_TARGET, F.inline(cells)).select("order_id", "feature", "value", PREPARED_TARGET)


HOLDOUT_CTE = "cut AS (SELECT max(order_purchase_timestamp) - INTERVAL 3 MONTH AS start FROM uniq)"

GROUPED_CTE = f"""{MASTER_CTE}, {FIRST_ITEM_CTE}, {CLEAN_PRODUCTS_CTE}, {HOLDOUT_CTE},
g AS (
  SELECT m.order_id, m.order_purchase_timestamp AS bought, m.order_delivered_customer_date AS got, m.Delayed_time,
    coalesce(m.order_purchase_timestamp >= (SELECT start FROM cut), false) AS holdout, fi.seller_id AS seller, s.seller_state,
    cp.product_category_name AS category, c.customer_state, c.customer_state || '_to_' || s.seller_state AS route, 'all' AS global
  FROM master m LEFT JOIN fi USING (order_id) LEFT JOIN cp ON cp.product_id = fi.product_id
  LEFT JOIN sellers s ON s.seller_id = fi.seller_id LEFT JOIN shop_customers c ON c.customer_id = m.customer_id)
"""


def _history_sql(group: str) -> str:
    return f"""h_{group} AS (
  SELECT o.order_id, count(p.order_id) AS {group}_prior_orders, avg(p.Delayed_time) AS {group}_prior_avg_delay,
    avg(CASE WHEN p.Delayed_time > 0 THEN 1.0 WHEN p.Delayed_time <= 0 THEN 0.0 END) AS {group}_prior_late_rate
  FROM g o LEFT JOIN g p ON p.{group} = o.{group} AND p.got < o.bought AND p.order_id <> o.order_id GROUP BY 1)"""


POINT_IN_TIME_TRAINING_SET_SQL = f"""
WITH {GROUPED_CTE}, {", ".join(map(_history_sql, GROUPS))}
SELECT order_id, Delayed_time, holdout, {", ".join(HISTORY_FEATURES)}
FROM g {" ".join(f"JOIN h_{group} USING (order_id)" for group in GROUPS)}
"""
