"""Declared schemas of the marketplace exports and a lazy reader for a table folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

S, I, D = T.StringType(), T.IntegerType(), T.DoubleType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# Raw export schemas; dates are text exactly as exported.
RAW_SCHEMAS: dict[str, T.StructType] = {
    "shop_orders": _schema(
        ("order_id", S), ("customer_id", S), ("order_status", S), ("order_purchase_timestamp", S),
        ("order_approved_at", S), ("order_delivered_carrier_date", S),
        ("order_delivered_customer_date", S), ("order_estimated_delivery_date", S)),
    "shop_customers": _schema(
        ("customer_id", S), ("customer_unique_id", S), ("customer_zip_code_prefix", I),
        ("customer_city", S), ("customer_state", S)),
    "order_items": _schema(
        ("order_id", S), ("order_item_id", I), ("product_id", S), ("seller_id", S),
        ("shipping_limit_date", S), ("price", D), ("freight_value", D)),
    "order_payments": _schema(
        ("order_id", S), ("payment_sequential", I), ("payment_type", S),
        ("payment_installments", I), ("payment_value", D)),
    "order_reviews": _schema(
        ("review_id", S), ("order_id", S), ("review_score", I), ("review_comment_title", S),
        ("review_comment_message", S), ("review_creation_date", S), ("review_answer_timestamp", S)),
    "products": _schema(
        ("product_id", S), ("product_category_name", S), ("product_weight_g", D),
        ("product_length_cm", D), ("product_height_cm", D), ("product_width_cm", D)),
    "sellers": _schema(
        ("seller_id", S), ("seller_zip_code_prefix", I), ("seller_city", S), ("seller_state", S)),
    "geolocation": _schema(
        ("geolocation_zip_code_prefix", I), ("geolocation_lat", D), ("geolocation_lng", D),
        ("geolocation_city", S), ("geolocation_state", S)),
    "product_category_translation": _schema(
        ("product_category_name", S), ("product_category_name_english", S)),
    "metrics_files": _schema(("file_name", S), ("content", S)),
}

# Logical keys of the order-side tables, used by the incremental load.
TABLE_KEYS: dict[str, list[str]] = {
    "shop_orders": ["order_id"],
    "shop_customers": ["customer_id"],
    "order_items": ["order_id", "order_item_id"],
    "order_payments": ["order_id", "payment_sequential"],
    "order_reviews": ["review_id"],
    "products": ["product_id"],
    "sellers": ["seller_id"],
    "geolocation": ["geolocation_zip_code_prefix", "geolocation_lat", "geolocation_lng"],
}

SOURCE_TABLES = list(RAW_SCHEMAS)[:9]
# Columns the bronze load adds to every row it appends.
LOAD_COLUMNS = ["ingestion_date", "source_table"]
BRONZE_TABLES = list(TABLE_KEYS)
# Most bytes of the stored layers are hexadecimal ids, which only an entropy coder makes smaller.
LAYER_CODEC = "zstd"


class Tables:
    """Lazy access to a folder of tables: the exports as ``<root>/<name>.parquet``, or a
    layer (bronze, silver) as ``<root>/<name>`` with ``layer=True``.

    Exports are read with the declared schema, so column types never depend on
    inference and Catalyst can prune columns and push filters into the Parquet scan. A
    layer's tables were written by this library and carry their own schema; their orders
    are already cleaned (``cleaned`` is then true).
    """

    def __init__(self, spark: SparkSession, root: str, fmt: str = "parquet", layer: bool = False):
        self.spark = spark
        self.root = root.rstrip("/")
        self.fmt = fmt
        self.layer = layer
        self.cleaned = layer
        self._cache: dict[str, DataFrame] = {}

    def path(self, name: str) -> str:
        return f"{self.root}/{name}" if (self.layer or self.fmt != "parquet") else f"{self.root}/{name}.{self.fmt}"

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._cache:
            reader = self.spark.read
            if name in RAW_SCHEMAS and not self.layer:
                reader = reader.schema(RAW_SCHEMAS[name])
            df = reader.format(self.fmt).load(self.path(name))
            if self.layer:
                # Load bookkeeping columns are not part of the business data.
                df = df.drop(*LOAD_COLUMNS)
            self._cache[name] = df
        return self._cache[name]

    def optional(self, name: str) -> DataFrame:
        """The table, or an empty frame with its declared schema when the export is absent."""
        from latetrack.sources.layers import path_exists
        if name in self._cache or path_exists(self.spark, self.path(name)):
            return self[name]
        return self.spark.createDataFrame([], RAW_SCHEMAS[name])

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return self[name]

    @property
    def orders(self) -> DataFrame:
        return self["shop_orders"]

    @property
    def customers(self) -> DataFrame:
        return self["shop_customers"]

    @property
    def items(self) -> DataFrame:
        return self["order_items"]

    @property
    def payments(self) -> DataFrame:
        return self["order_payments"]

    @property
    def reviews(self) -> DataFrame:
        return self["order_reviews"]
