"""Order-level building blocks: clean unique orders, the delay target and per-order lookups.

Every child table is reduced to one row per order (lowest item id, lowest payment
sequence, lowest review id) *before* it meets the orders, so joins never fan out
and each reduction is a map-side-combined aggregate on ``order_id``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from latetrack.functions.expressions import floor_days_between
from latetrack.operators.cleaning import clean_order_payments, clean_orders, clean_products

TARGET = "Delayed_time"
DELAY_MIN, DELAY_MAX = -3, 12


def unique_clean_orders(orders: DataFrame, cleaned: bool = False) -> DataFrame:
    """Clean delivered orders, one row per ``order_id`` (repeated ids are identical copies).

    With ``cleaned`` the input already holds cleaned orders (for example a bronze or
    silver table) and only the repeats are removed.
    """
    return (orders if cleaned else clean_orders(orders)).dropDuplicates(["order_id"])


def with_delay(orders: DataFrame, name: str = TARGET) -> DataFrame:
    """Add the whole-day delay, ``floor(delivered - estimated)`` in days."""
    return orders.withColumn(
        name, floor_days_between("order_estimated_delivery_date", "order_delivered_customer_date"))


def within_delay_range(orders: DataFrame, lo: int = DELAY_MIN, hi: int = DELAY_MAX,
                       name: str = TARGET) -> DataFrame:
    """Keep ``lo <= delay <= hi``; a NULL delay is dropped."""
    return orders.where(F.col(name).between(lo, hi))


def master_orders(orders: DataFrame, lo: int = DELAY_MIN, hi: int = DELAY_MAX, cleaned: bool = False) -> DataFrame:
    """Clean unique delivered orders with the delay target inside the valid range.

    The range filter needs only the orders table, so it runs before any join.
    """
    return within_delay_range(with_delay(unique_clean_orders(orders, cleaned)), lo, hi)


def _first_by(df: DataFrame, key: str, order_col: str, name: str) -> DataFrame:
    others = [c for c in df.columns if c != key]
    picked = df.groupBy(key).agg(F.min_by(F.struct(*others), F.col(order_col)).alias(name))
    return picked.select(key, f"{name}.*")


def first_items(items: DataFrame) -> DataFrame:
    """The item with the lowest ``order_item_id`` of each order (repeated rows are copies)."""
    return _first_by(items.where(F.col("order_item_id").isNotNull()), "order_id", "order_item_id", "_i")


def first_payments(payments: DataFrame, clean: bool = True) -> DataFrame:
    """The payment with the lowest ``payment_sequential`` of each order, after cleaning."""
    p = clean_order_payments(payments) if clean else payments
    return _first_by(p.where(F.col("payment_sequential").isNotNull()), "order_id", "payment_sequential", "_p")


def first_reviews(reviews: DataFrame) -> DataFrame:
    """The review with the lowest ``review_id`` of each order (score and id only)."""
    r = reviews.select("order_id", "review_id", "review_score").where(F.col("review_id").isNotNull())
    return _first_by(r, "order_id", "review_id", "_r")


def first_item_context(items: DataFrame, products: DataFrame | None = None,
                       sellers: DataFrame | None = None) -> DataFrame:
    """First item per order, optionally with its clean product and its seller."""
    fi = first_items(items)
    if products is not None:
        fi = fi.join(clean_products(products), "product_id", "left")
    if sellers is not None:
        fi = fi.join(sellers, "seller_id", "left")
    return fi


# Candidate numeric features taken from the first item, its product and the first payment.
CANDIDATE_FEATURES = [
    "price", "freight_value", "payment_value", "payment_installments", "product_weight_g",
    "product_length_cm", "product_height_cm", "product_width_cm",
]


def candidate_frame(orders: DataFrame, items: DataFrame, products: DataFrame,
                    payments: DataFrame) -> DataFrame:
    """Master orders with the eight candidate features (NULL where a lookup misses)."""
    m = master_orders(orders).select("order_id", "order_purchase_timestamp",
                                     "order_delivered_customer_date", TARGET)
    fi = first_items(items).select("order_id", "product_id", "price", "freight_value")
    prod = clean_products(products).select("product_id", "product_weight_g", "product_length_cm",
                                           "product_height_cm", "product_width_cm")
    pay = first_payments(payments).select("order_id", "payment_value", "payment_installments")
    out = (m.join(fi, "order_id", "left").join(prod, "product_id", "left")
           .join(pay, "order_id", "left"))
    return out.select("order_id", "order_purchase_timestamp", "order_delivered_customer_date",
                      TARGET, *CANDIDATE_FEATURES)
