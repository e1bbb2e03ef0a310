"""Streaming ingest, incremental bronze loads and CSV round trips on rows built here (all made up)."""

import tempfile
import uuid
from pathlib import Path

from latetrack.sources import layers
from latetrack.sources.tables import RAW_SCHEMAS
from latetrack.streaming import orders_stream

SCHEMA = RAW_SCHEMAS["shop_orders"]


def _o(oid, purchase="2022-01-01 10:00:00", delivered="2022-01-12 00:00:00", status="delivered"):
    return (oid, "c", status, purchase, "2022-01-01 11:00:00", "2022-01-02 10:00:00", delivered,
            "2022-01-10 00:00:00")


def _drop_files(spark, folder, batches):
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, SCHEMA).coalesce(1).write.mode("overwrite").parquet(f"{folder}/part_{i}")


def test_stream_ingest_is_idempotent_across_restart_and_replay(spark):
    root = tempfile.mkdtemp(prefix="latetrack-stream-")
    src = f"{root}/in"
    _drop_files(spark, src, [[_o("a"), _o("b"), _o("b")], [_o("b"), _o("c"), _o("x", status="shipped")]])
    stream = orders_stream.order_file_stream(spark, src + "/*", max_files=1)
    orders_stream.ingest_orders_stream(stream, f"{root}/bronze", f"{root}/ckpt").awaitTermination()
    first = spark.read.parquet(f"{root}/bronze/shop_orders").groupBy("order_id").count().collect()
    assert {r["order_id"]: r["count"] for r in first} == {"a": 1, "b": 2, "c": 1}
    stream = orders_stream.order_file_stream(spark, src + "/*")
    orders_stream.ingest_orders_stream(stream, f"{root}/bronze", f"{root}/ckpt").awaitTermination()
    stream = orders_stream.order_file_stream(spark, src + "/*")
    orders_stream.ingest_orders_stream(stream, f"{root}/bronze", f"{root}/ckpt_replay").awaitTermination()
    assert spark.read.parquet(f"{root}/bronze/shop_orders").count() == 4


def test_daily_late_rate_counts_late_arrivals_once(spark):
    root = tempfile.mkdtemp(prefix="latetrack-stream-")
    src = f"{root}/in"
    late_file = [_o("old", purchase="2021-06-01 10:00:00", delivered="2021-06-20 00:00:00")]
    _drop_files(spark, src, [[_o("a"), _o("b", delivered="2022-01-09 00:00:00")], [_o("a")], late_file])
    stream = orders_stream.order_file_stream(spark, src + "/*")
    orders_stream.daily_late_rate_stream(stream, f"{root}/out", f"{root}/ckpt").awaitTermination()
    out = {str(r["purchase_date"]): r for r in spark.read.parquet(f"{root}/out").collect()}
    assert out["2022-01-01"]["delivered_orders"] == 2 and out["2022-01-01"]["late_orders"] == 1
    assert out["2022-01-01"]["late_rate"] == 50.0
    assert out["2021-06-01"]["delivered_orders"] == 1


def test_incremental_load_adds_only_new_keys(spark):
    bronze = tempfile.mkdtemp(prefix="latetrack-bronze-")
    first = spark.createDataFrame([_o("a"), _o("b")], SCHEMA)
    r1 = layers.load_bronze_table(spark, "shop_orders", first, bronze)
    assert r1["loaded_records"] == 2 and r1["status"] == "success"
    second = spark.createDataFrame([_o("b", purchase="2022-01-02 10:00:00"), _o("c"), _o("c")], SCHEMA)
    r2 = layers.load_bronze_table(spark, "shop_orders", second, bronze)
    assert r2["loaded_records"] == 2 and r2["existing_records"] == 2
    b = spark.read.parquet(f"{bronze}/shop_orders").where("order_id = 'b'").first()
    assert str(b["order_purchase_timestamp"]) == "2022-01-01 10:00:00"
    r3 = layers.load_bronze_table(spark, "shop_orders", second, bronze)
    assert r3["loaded_records"] == 0 and r3["status"] == "up_to_date"
    empty = spark.createDataFrame([], SCHEMA)
    assert layers.load_bronze_table(spark, "shop_orders", empty, bronze)["status"] == "empty_source"


def test_null_keys_match_in_incremental_load(spark):
    bronze = tempfile.mkdtemp(prefix="latetrack-bronze-")
    geo = RAW_SCHEMAS["geolocation"]
    rows = [(None, 1.0, 2.0, "x", "ST")]
    layers.load_bronze_table(spark, "geolocation", spark.createDataFrame(rows, geo), bronze)
    again = layers.load_bronze_table(spark, "geolocation", spark.createDataFrame(rows, geo), bronze)
    assert again["loaded_records"] == 0


def test_csv_export_round_trip_is_exact(spark):
    root = tempfile.mkdtemp(prefix="latetrack-csv-")
    # Review texts below are made up for the test: quotes, CR/LF, accents, emoji, padding.
    rows = [("r1", "o1", 5, "  Ótimo \"produto\"  ", "linha 1\r\nlinha 2 😀", "2022-01-01 00:00:00",
             "2022-01-02 10:00:00"),
            ("r2", "o2", None, None, None, "2022-01-01 00:00:00", "2022-01-02 10:00:00")]
    # An empty CSV field stands for NULL, as in the exports, so empty text is not part of the round trip.
    df = spark.createDataFrame(rows, RAW_SCHEMAS["order_reviews"])
    layers.write_csv_export(df, f"{root}/reviews")
    back = layers.read_csv_export(spark, f"{root}/reviews", "order_reviews")
    assert sorted(back.collect(), key=lambda r: r["review_id"]) == sorted(df.collect(), key=lambda r: r["review_id"])
    report = layers.land_sources(spark, {"order_reviews": (f"{root}/reviews", "csv"),
                                         "sellers": (f"{root}/absent", "csv")}, f"{root}/source")
    assert [(r["table"], r["rows"], r["status"]) for r in report.collect()] == [("order_reviews", 2, "success")]


def test_jdbc_round_trip_with_embedded_database(spark):
    from latetrack.sources import jdbc
    # An in-memory embedded database that lives inside the test's JVM only.
    url = "jdbc:derby:memory:latetrack_jdbc_test;create=true"
    props = {"driver": "org.apache.derby.iapi.jdbc.AutoloadedDriver"}
    rows = [(i, f"o{i}", float(i) / 4) for i in range(1, 101)]
    df = spark.createDataFrame(rows, "seq int, order_id string, value double")
    jdbc.write_table(df, url, "payments_probe", mode="overwrite", properties=props)
    back = jdbc.read_table(spark, url, "payments_probe", properties=props, partition_column="seq", num_partitions=4)
    assert back.rdd.getNumPartitions() == 4
    got = sorted((r[0], r[1], r[2]) for r in back.collect())
    assert got == rows
    jdbc.write_table(df.limit(10), url, "payments_probe", mode="append", properties=props)
    assert jdbc.read_table(spark, url, "payments_probe", properties=props).count() == 110


def test_daily_late_rate_state_survives_restart(spark):
    root = tempfile.mkdtemp(prefix="latetrack-stream-")
    src = f"{root}/in"
    _drop_files(spark, src, [[_o("a"), _o("b", delivered="2022-01-09 00:00:00")]])
    orders_stream.daily_late_rate_stream(orders_stream.order_file_stream(spark, src + "/*"), f"{root}/out",
                                         f"{root}/ckpt").awaitTermination()
    # New files arrive after the stop: a repeat of order a and a new late order c.
    spark.createDataFrame([_o("a"), _o("c")], SCHEMA).coalesce(1).write.parquet(f"{src}/part_9")
    orders_stream.daily_late_rate_stream(orders_stream.order_file_stream(spark, src + "/*"), f"{root}/out",
                                         f"{root}/ckpt").awaitTermination()
    row = spark.read.parquet(f"{root}/out").where("purchase_date = DATE'2022-01-01'").first()
    assert (row["delivered_orders"], row["late_orders"]) == (3, 2)


def test_layers_store_ids_in_less_space_than_their_text(spark, tmp_path):
    rows = [(uuid.UUID(int=n * 0x9E3779B97F4A7C15F39CC0605CEDC835 % 2**128).hex, "c", 1, "city", "SP") for n in range(20_000)]
    spark.createDataFrame(rows, RAW_SCHEMAS["shop_customers"]).coalesce(1).write.parquet(f"{tmp_path}/export")
    layers.land_sources(spark, {"shop_customers": (f"{tmp_path}/export", "parquet")}, f"{tmp_path}/source")
    layers.load_bronze(spark, {"shop_customers": spark.read.parquet(f"{tmp_path}/source/shop_customers")}, f"{tmp_path}/bronze")
    layers.promote_to_silver(spark, f"{tmp_path}/bronze", f"{tmp_path}/silver", ["shop_customers"])
    for layer in ("source", "bronze", "silver"):
        stored = sum(p.stat().st_size for p in Path(f"{tmp_path}/{layer}/shop_customers").glob("*.parquet"))
        assert stored < 0.8 * 32 * len(rows), layer
