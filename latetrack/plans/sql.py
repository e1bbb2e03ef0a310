"""Shared fragments of the DuckDB reference SQL that the tests compare the jobs with.

The fragments restate the cleaning rules independently of the Spark code: exact
'delivered' status, no NULL among the eight order columns, strict date layout, one
row per order id, whole-day delay within -3..12.
"""

from __future__ import annotations


def PARSE(c: str, alias: str | None = None) -> str:
    """DuckDB expression parsing 'YYYY-MM-DD HH:MM:SS' text strictly, else NULL."""
    return (f"CASE WHEN regexp_full_match({c}, '\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}:\\d{{2}}:\\d{{2}}') "
            f"THEN try_strptime({c}, '%Y-%m-%d %H:%M:%S') END AS {alias or c}")


CLEAN_UNIQUE_CTE = f"""
uniq AS (
  SELECT DISTINCT order_id, customer_id, order_status, {PARSE('order_purchase_timestamp')},
    {PARSE('order_approved_at')}, {PARSE('order_delivered_carrier_date')},
    {PARSE('order_delivered_customer_date')}, {PARSE('order_estimated_delivery_date')}
  FROM shop_orders
  WHERE order_status = 'delivered' AND order_id IS NOT NULL AND customer_id IS NOT NULL
    AND order_purchase_timestamp IS NOT NULL AND order_approved_at IS NOT NULL
    AND order_delivered_carrier_date IS NOT NULL AND order_delivered_customer_date IS NOT NULL
    AND order_estimated_delivery_date IS NOT NULL)
"""

MASTER_CTE = f"""{CLEAN_UNIQUE_CTE},
delayed AS (
  SELECT *, CAST(floor(date_diff('microsecond', order_estimated_delivery_date,
                                 order_delivered_customer_date) / 86400000000.0) AS BIGINT) AS Delayed_time
  FROM uniq),
master AS (SELECT * FROM delayed WHERE Delayed_time BETWEEN -3 AND 12)
"""

FIRST_ITEM_CTE = """
fi AS (SELECT order_id, arg_min(seller_id, order_item_id) AS seller_id,
              arg_min(product_id, order_item_id) AS product_id,
              arg_min(price, order_item_id) AS price,
              arg_min(freight_value, order_item_id) AS freight_value
       FROM order_items WHERE order_item_id IS NOT NULL GROUP BY 1)
"""

CLEAN_PRODUCTS_CTE = """
cp AS (SELECT * FROM products
  WHERE product_id IS NOT NULL AND product_category_name IS NOT NULL
    AND product_weight_g IS NOT NULL AND NOT isnan(product_weight_g)
    AND product_length_cm IS NOT NULL AND NOT isnan(product_length_cm)
    AND product_height_cm IS NOT NULL AND NOT isnan(product_height_cm)
    AND product_width_cm IS NOT NULL AND NOT isnan(product_width_cm)
    AND product_weight_g <> 0)
"""

FIRST_PAYMENT_CTE = """
cpay AS (SELECT order_id, payment_sequential,
    array_to_string(list_transform(string_split(payment_type, '_'), lambda w: upper(w[1]) || lower(w[2:])), ' ')
      AS payment_type, payment_installments, payment_value
  FROM order_payments
  WHERE payment_installments IS DISTINCT FROM 0
    AND NOT coalesce(payment_value = 0 AND payment_type = 'not_defined', false)),
pay AS (SELECT order_id, arg_min(payment_type, payment_sequential) AS payment_type,
               arg_min(payment_value, payment_sequential) AS payment_value,
               arg_min(payment_installments, payment_sequential) AS payment_installments
        FROM cpay WHERE payment_sequential IS NOT NULL GROUP BY 1)
"""

CANDIDATES_CTE = f"""{MASTER_CTE}, {FIRST_ITEM_CTE}, {CLEAN_PRODUCTS_CTE}, {FIRST_PAYMENT_CTE},
cand AS (
  SELECT m.order_id, m.Delayed_time, fi.price, fi.freight_value, pay.payment_value,
    CAST(pay.payment_installments AS DOUBLE) AS payment_installments, cp.product_weight_g,
    cp.product_length_cm, cp.product_height_cm, cp.product_width_cm
  FROM master m LEFT JOIN fi USING (order_id) LEFT JOIN cp ON cp.product_id = fi.product_id
  LEFT JOIN pay ON pay.order_id = m.order_id)
"""
