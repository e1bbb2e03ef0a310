"""Seller reports: monthly skew of items and late orders, and who causes late deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from latetrack.functions.expressions import MICROS_PER_DAY, floor_days_between, micros_between, parse_timestamp
from latetrack.operators.cleaning import ORDER_DATE_COLUMNS, clean_order_items, orders_kept
from latetrack.operators.orders import DELAY_MAX, first_items, unique_clean_orders
from latetrack.operators.ordering import keyed_prefix
from latetrack.plans.sql import CLEAN_UNIQUE_CTE, PARSE
from latetrack.sources.tables import Tables


def seller_hot_key_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each seller's monthly share of items, orders and late orders, largest first.

    Takes orders of any status by purchase month. An item counts for its own seller, an order for
    the seller of its first item. Rows without a seller are left out.
    """
    t = Tables(spark, tables_dir)
    dated = t.orders.where("order_id is not null").withColumn("_kept", orders_kept()).withColumns(
        {c: parse_timestamp(c) for c in ORDER_DATE_COLUMNS})
    delay = floor_days_between("order_estimated_delivery_date", "order_delivered_customer_date")
    orders = (dated.where("order_purchase_timestamp is not null").groupBy("order_id").agg(
        F.min(F.trunc("order_purchase_timestamp", "month")).alias("month"),
        F.max((F.col("_kept") & F.coalesce(delay.between(1, DELAY_MAX), F.lit(False))).cast("int")).alias("late")))
    items = (t.items.where("order_item_id is not null and seller_id is not null").join(orders, "order_id")
             .groupBy("order_id", "order_item_id").agg(
                 F.min("seller_id").alias("seller_id"), F.first("month").alias("month"), F.first("late").alias("late")))
    # One row per order first: an order has few items, and its seller is that of the lowest item id.
    per_order = items.groupBy("order_id").agg(
        F.first("month").alias("month"), F.first("late").alias("late"),
        F.min_by("seller_id", "order_item_id").alias("owner"), F.collect_list("seller_id").alias("sellers"))
    owned = F.col("seller_id") == F.col("owner")
    first = F.col("place") == F.expr("array_position(sellers, owner) - 1")
    sold = (per_order.select("*", F.posexplode("sellers").alias("place", "seller_id")).groupBy("month", "seller_id").agg(
        F.count(F.lit(1)).alias("items"), F.count_if(owned & first).alias("orders"),
        F.count_if(owned & first & (F.col("late") == 1)).alias("late_orders")))
    ranked = keyed_prefix(sold.withColumn("_fewer", -F.col("items")), ["month"], ["_fewer", "seller_id"],
                          {"_so_far": F.col("items").cast("double")})
    totals = ranked.groupBy("month").agg(*[F.sum(c).alias(f"_all_{c}") for c in ("items", "orders", "late_orders")])
    share = {n: F.try_divide(100.0 * F.col(c), F.col(f"_all_{c}")).alias(n)
             for n, c in (("item_share", "items"), ("order_share", "orders"), ("late_share", "late_orders"))}
    return ranked.join(totals, "month").select(
        "month", "seller_id", "items", "orders", "late_orders", *share.values(),
        (F.col("_key_row") + 1).cast("int").alias("item_rank"),
        (100.0 * F.col("_so_far") / F.col("_all_items")).alias("cumulative_item_share"))


def late_responsibility_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per seller: did late deliveries begin with a late handover to the carrier, or on the carrier's way?

    A late order whose carrier date or shipping limit is missing counts as unknown.
    """
    t = Tables(spark, tables_dir)
    first = clean_order_items(first_items(t.items).select("order_id", "seller_id", "shipping_limit_date"))
    handover = F.col("order_delivered_carrier_date") > F.col("shipping_limit_date")
    overrun = micros_between("shipping_limit_date", "order_delivered_carrier_date")
    late = F.col("order_delivered_customer_date") > F.col("order_estimated_delivery_date")
    return (unique_clean_orders(t.orders).join(first.where("seller_id is not null"), "order_id").groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("orders"), F.count_if(handover).alias("late_handovers"),
        (F.avg(F.when(handover, overrun)) / float(MICROS_PER_DAY)).alias("avg_late_handover_days"),
        F.count_if(late).alias("late_orders"), F.count_if(late & handover).alias("late_by_seller"),
        F.count_if(late & ~handover).alias("late_by_carrier"), F.count_if(late & handover.isNull()).alias("late_unknown")))


SELLER_HOT_KEY_PROFILE_SQL = f"""
WITH {CLEAN_UNIQUE_CTE},
late AS (SELECT DISTINCT order_id FROM uniq WHERE floor(date_diff('microsecond', order_estimated_delivery_date,
           order_delivered_customer_date) / 86400000000.0) BETWEEN 1 AND 12),
dated AS (SELECT order_id, {PARSE('order_purchase_timestamp', 'bought')} FROM shop_orders WHERE order_id IS NOT NULL),
o AS (SELECT order_id, CAST(date_trunc('month', min(bought)) AS DATE) AS month FROM dated WHERE bought IS NOT NULL GROUP BY 1),
i AS (SELECT order_id, order_item_id, min(seller_id) AS seller_id FROM order_items
      WHERE order_item_id IS NOT NULL AND seller_id IS NOT NULL GROUP BY 1, 2),
x AS (SELECT o.month, i.*, order_item_id = min(order_item_id) OVER (PARTITION BY i.order_id) AS head,
        i.order_id IN (SELECT order_id FROM late) AS late FROM i JOIN o USING (order_id)),
s AS (SELECT month, seller_id, count(*) AS items, count(*) FILTER (head) AS orders,
        count(*) FILTER (head AND late) AS late_orders FROM x GROUP BY 1, 2)
SELECT month, seller_id, items, orders, late_orders,
  100.0 * items / sum(items) OVER m AS item_share, 100.0 * orders / nullif(sum(orders) OVER m, 0) AS order_share,
  100.0 * late_orders / nullif(sum(late_orders) OVER m, 0) AS late_share,
  row_number() OVER (m ORDER BY items DESC, seller_id) AS item_rank,
  100.0 * sum(items) OVER (m ORDER BY items DESC, seller_id) / sum(items) OVER m AS cumulative_item_share
FROM s WINDOW m AS (PARTITION BY month)
"""

LATE_RESPONSIBILITY_REPORT_SQL = f"""
WITH {CLEAN_UNIQUE_CTE},
i AS (SELECT order_id, arg_min(seller_id, order_item_id) AS seller_id, arg_min(shipping_limit_date, order_item_id) AS due
      FROM order_items WHERE order_item_id IS NOT NULL GROUP BY 1),
d AS (SELECT order_id, seller_id, {PARSE('due', 'due')} FROM i WHERE seller_id IS NOT NULL),
x AS (SELECT seller_id, order_delivered_carrier_date > due AS handover, order_delivered_carrier_date AS handed, due,
        order_delivered_customer_date > order_estimated_delivery_date AS late FROM uniq JOIN d USING (order_id))
SELECT seller_id, count(*) AS orders, count(*) FILTER (handover) AS late_handovers,
  avg(date_diff('microsecond', due, handed)) FILTER (handover) / 86400000000.0 AS avg_late_handover_days,
  count(*) FILTER (late) AS late_orders, count(*) FILTER (late AND handover) AS late_by_seller,
  count(*) FILTER (late AND NOT handover) AS late_by_carrier, count(*) FILTER (late AND handover IS NULL) AS late_unknown
FROM x GROUP BY 1
"""
