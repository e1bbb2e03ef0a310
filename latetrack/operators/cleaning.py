"""Per-table cleaning rules applied on the way into bronze.

Customers, sellers and geolocation have no rule and pass unchanged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from latetrack.functions.expressions import parse_timestamp, title_words

ORDER_COLUMNS = [
    "order_id", "customer_id", "order_status", "order_purchase_timestamp", "order_approved_at",
    "order_delivered_carrier_date", "order_delivered_customer_date", "order_estimated_delivery_date",
]
ORDER_DATE_COLUMNS = ORDER_COLUMNS[3:]
REVIEW_TEXT_COLUMNS = ["review_comment_title", "review_comment_message"]


def orders_kept(status: str = "delivered") -> Column:
    """Rows that survive order cleaning: the exact status text and no NULL among the eight columns."""
    cond = F.col("order_status") == status
    for c in ORDER_COLUMNS:
        cond = cond & F.col(c).isNotNull()
    return cond


def payments_kept() -> Column:
    """Payments that survive cleaning: not 0 instalments (NULL kept), not a value-0 'not_defined'."""
    zero_installments = F.coalesce(F.col("payment_installments") == 0, F.lit(False))
    undefined_zero = F.coalesce(
        (F.col("payment_value") == 0) & (F.col("payment_type") == "not_defined"), F.lit(False))
    return ~zero_installments & ~undefined_zero


def products_kept(df: DataFrame) -> Column:
    """Products with no NULL (or NaN) attribute and a weight other than 0."""
    cond = F.col("product_weight_g") != 0
    for name, dtype in df.dtypes:
        c = F.col(name)
        cond = cond & c.isNotNull()
        if dtype in ("double", "float"):
            cond = cond & ~F.isnan(c)
    return cond


def clean_orders(orders: DataFrame, status: str = "delivered") -> DataFrame:
    """Delivered orders (exact status text) with every column present, dates parsed.

    The NULL check runs on the raw text, so a row with junk date text survives and
    the date becomes NULL afterwards. Repeated rows are kept.
    """
    kept = orders.where(orders_kept(status))
    return kept.withColumns({c: parse_timestamp(c) for c in ORDER_DATE_COLUMNS})


def clean_order_items(items: DataFrame) -> DataFrame:
    """Parse ``shipping_limit_date``; unparseable text becomes NULL. No row is dropped."""
    return items.withColumn("shipping_limit_date", parse_timestamp("shipping_limit_date"))


def clean_order_payments(payments: DataFrame) -> DataFrame:
    """Drop 0 instalments (NULL kept) and value-0 'not_defined' rows; title-case the type."""
    return payments.where(payments_kept()).withColumn("payment_type", title_words("payment_type"))


def clean_order_reviews(reviews: DataFrame) -> DataFrame:
    """Drop the free-text comment columns when present."""
    return reviews.drop(*[c for c in REVIEW_TEXT_COLUMNS if c in reviews.columns])


def clean_products(products: DataFrame) -> DataFrame:
    """Drop products with any NULL or NaN attribute, or with weight 0."""
    return products.where(products_kept(products))


CLEANERS = {
    "shop_orders": clean_orders,
    "order_items": clean_order_items,
    "order_payments": clean_order_payments,
    "order_reviews": clean_order_reviews,
    "products": clean_products,
}


def kept_rows(name: str, df: DataFrame) -> Column:
    """The row filter of the cleaning rule for ``name`` (every row for tables that drop none)."""
    if name == "shop_orders":
        return orders_kept()
    if name == "order_payments":
        return payments_kept()
    if name == "products":
        return products_kept(df)
    return F.lit(True)


def clean_table(name: str, df: DataFrame) -> DataFrame:
    """Apply the cleaning rule registered for ``name``; tables without one pass unchanged."""
    cleaner = CLEANERS.get(name)
    return cleaner(df) if cleaner else df
