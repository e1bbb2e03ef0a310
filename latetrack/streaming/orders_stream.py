"""Structured Streaming jobs over order export files as they arrive.

* ``ingest_orders_stream``: each micro-batch is cleaned like bronze orders and
  anti-joined on ``order_id`` against the bronze table before appending, so a replay
  or a restart from the checkpoint never adds a row twice.
* ``daily_late_rate_stream`` and ``seller_violation_stream``: order ids are
  de-duplicated in streaming state across batches and counted per purchase day or per
  seller. No watermark is set, so rows arriving long after later rows are still
  counted; the de-duplication state grows with the number of distinct orders and is
  spread over the shuffle partitions by order id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from latetrack.functions.expressions import days_between, floor_days_between, parse_timestamp
from latetrack.operators.cleaning import ORDER_COLUMNS, clean_orders
from latetrack.operators.orders import first_items
from latetrack.session import new_run_dir
from latetrack.sources.layers import read_table
from latetrack.sources.tables import RAW_SCHEMAS, Tables


def order_file_stream(spark: SparkSession, path: str, max_files: int | None = None) -> DataFrame:
    """A stream of order export files (Parquet) with the declared schema.

    ``path`` is a folder of files or a pattern; ``max_files`` bounds a micro-batch.
    """
    reader = spark.readStream.schema(RAW_SCHEMAS["shop_orders"])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(path)


def _append_new_orders(bronze_dir: str):
    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        cleaned = clean_orders(batch)
        existing = read_table(spark, bronze_dir, "shop_orders")
        if existing is not None:
            # Only bronze ids that occur in this batch matter; the semi join lets adaptive
            # execution broadcast the (batch-sized) id list instead of shuffling all of bronze.
            batch_ids = cleaned.select("order_id").distinct()
            seen = existing.select("order_id").join(batch_ids, "order_id", "left_semi").distinct()
            cleaned = cleaned.join(seen, "order_id", "left_anti")
        out = cleaned.withColumns({"source_table": F.lit("shop_orders"), "ingestion_date": F.current_timestamp()})
        out.select(*ORDER_COLUMNS, "source_table", "ingestion_date").write.mode("append").parquet(
            f"{bronze_dir}/shop_orders")
    return handle


def ingest_orders_stream(stream: DataFrame, bronze_dir: str, checkpoint: str):
    """Start the bronze-orders ingest; drains available files (``availableNow``) and returns the query."""
    return (stream.writeStream.foreachBatch(_append_new_orders(bronze_dir))
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def _overwrite_table(path: str):
    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(path)
    return handle


def _counted_orders(stream: DataFrame, required: list[str]) -> DataFrame:
    """Clean delivered orders with the required dates parseable, one per order id across batches."""
    c = stream.where(F.col("order_status") == "delivered").na.drop("any", subset=ORDER_COLUMNS)
    c = c.withColumns({k: parse_timestamp(k) for k in required})
    for k in required:
        c = c.where(F.col(k).isNotNull())
    return c.dropDuplicates(["order_id"])


def daily_late_rate_stream(stream: DataFrame, out_path: str, checkpoint: str):
    """Late counts and rate per purchase day, the whole table rewritten after every batch."""
    o = _counted_orders(stream, ["order_purchase_timestamp", "order_delivered_customer_date",
                                 "order_estimated_delivery_date"])
    y = floor_days_between("order_estimated_delivery_date", "order_delivered_customer_date")
    agg = o.withColumn("_y", y).groupBy(F.to_date("order_purchase_timestamp").alias("purchase_date")).agg(
        F.count(F.lit(1)).alias("delivered_orders"),
        F.sum(F.when(F.col("_y") > 0, 1).otherwise(0)).cast("bigint").alias("late_orders"),
        F.avg("_y").alias("avg_delay"))
    agg = agg.withColumn("late_rate", F.col("late_orders") * 100.0 / F.col("delivered_orders"))
    return (agg.writeStream.outputMode("complete").foreachBatch(_overwrite_table(out_path))
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def seller_violation_stream(stream: DataFrame, items: DataFrame, out_path: str, checkpoint: str):
    """Running delivered and violated counts per first-item seller (a stream-static join).

    Each order's seller is written down once, before the stream starts, so that no batch reads all items.
    """
    o = _counted_orders(stream, ["order_approved_at", "order_delivered_customer_date",
                                 "order_estimated_delivery_date"])
    dev = (days_between("order_approved_at", "order_delivered_customer_date")
           - days_between("order_approved_at", "order_estimated_delivery_date"))
    lookup = new_run_dir(items.sparkSession, "order-sellers")
    first_items(items).select("order_id", "seller_id").write.mode("overwrite").parquet(lookup)
    sellers = items.sparkSession.read.parquet(lookup)
    j = o.select("order_id", dev.alias("_dev")).join(sellers, "order_id", "inner")
    agg = j.groupBy("seller_id").agg(F.count(F.lit(1)).alias("delivered_orders"),
                                     F.sum(F.when(F.col("_dev") > 0, 1).otherwise(0)).cast("bigint")
                                     .alias("violations"))
    agg = agg.withColumn("violation_rate", F.col("violations") * 100.0 / F.col("delivered_orders"))
    return (agg.writeStream.outputMode("complete").foreachBatch(_overwrite_table(out_path))
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def _orders_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    # A pattern is resolved anew for each batch and matches a file as well as a folder of part files.
    return order_file_stream(spark, f"{tables_dir}/shop_orders.parque[t]")


def orders_stream_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drain the order files into bronze orders and return the bronze table."""
    run = new_run_dir(spark, "stream")
    q = ingest_orders_stream(_orders_stream(spark, tables_dir), f"{run}/bronze", f"{run}/ckpt/ingest")
    q.awaitTermination()
    return spark.read.parquet(f"{run}/bronze/shop_orders")


def streaming_daily_late_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drain the order files and return the maintained per-day late-rate table."""
    run = new_run_dir(spark, "stream")
    q = daily_late_rate_stream(_orders_stream(spark, tables_dir), f"{run}/daily", f"{run}/ckpt/daily")
    q.awaitTermination()
    return spark.read.parquet(f"{run}/daily").select(
        "purchase_date", "delivered_orders", "late_orders", "late_rate", "avg_delay")


def streaming_seller_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drain the order files and return the maintained per-seller violation table."""
    run = new_run_dir(spark, "stream")
    items = Tables(spark, tables_dir).items
    q = seller_violation_stream(_orders_stream(spark, tables_dir), items, f"{run}/sellers", f"{run}/ckpt/sellers")
    q.awaitTermination()
    return spark.read.parquet(f"{run}/sellers").select("seller_id", "delivered_orders", "violations",
                                                      "violation_rate")


def _parse_sql(c: str) -> str:
    return (f"CASE WHEN regexp_full_match({c}, '\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}:\\d{{2}}:\\d{{2}}') "
            f"THEN try_strptime({c}, '%Y-%m-%d %H:%M:%S') END")


_COUNTED_CTE = f"""
c AS (SELECT DISTINCT order_id, {_parse_sql('order_purchase_timestamp')} AS p, {_parse_sql('order_approved_at')} AS a,
        {_parse_sql('order_delivered_customer_date')} AS d, {_parse_sql('order_estimated_delivery_date')} AS e
      FROM shop_orders
      WHERE order_status = 'delivered' AND order_id IS NOT NULL AND customer_id IS NOT NULL
        AND order_purchase_timestamp IS NOT NULL AND order_approved_at IS NOT NULL
        AND order_delivered_carrier_date IS NOT NULL AND order_delivered_customer_date IS NOT NULL
        AND order_estimated_delivery_date IS NOT NULL)
"""

# Reference SQL (DuckDB) for the final state of the two running aggregates after the whole table.
STREAMING_DAILY_LATE_RATE_SQL = f"""
WITH {_COUNTED_CTE},
y AS (SELECT CAST(p AS DATE) AS purchase_date,
        CAST(floor(date_diff('microsecond', e, d) / 86400000000.0) AS BIGINT) AS y
      FROM c WHERE p IS NOT NULL AND d IS NOT NULL AND e IS NOT NULL)
SELECT purchase_date, count(*) AS delivered_orders, CAST(sum(CASE WHEN y > 0 THEN 1 ELSE 0 END) AS BIGINT)
  AS late_orders, 100.0 * sum(CASE WHEN y > 0 THEN 1 ELSE 0 END) / count(*) AS late_rate, avg(y) AS avg_delay
FROM y GROUP BY 1
"""

STREAMING_SELLER_VIOLATIONS_SQL = f"""
WITH {_COUNTED_CTE},
fi AS (SELECT order_id, arg_min(seller_id, order_item_id) AS seller_id FROM order_items
       WHERE order_item_id IS NOT NULL GROUP BY 1),
v AS (SELECT fi.seller_id, date_diff('microsecond', a, d) / 86400000000.0
        - date_diff('microsecond', a, e) / 86400000000.0 AS dev
      FROM c JOIN fi USING (order_id) WHERE a IS NOT NULL AND d IS NOT NULL AND e IS NOT NULL)
SELECT seller_id, count(*) AS delivered_orders, CAST(sum(CASE WHEN dev > 0 THEN 1 ELSE 0 END) AS BIGINT)
  AS violations, 100.0 * sum(CASE WHEN dev > 0 THEN 1 ELSE 0 END) / count(*) AS violation_rate
FROM v GROUP BY 1
"""
