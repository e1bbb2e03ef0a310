"""Cases at the edges of the time line and of the stored tables' layout; all rows are made up."""

import datetime as dt

from pyspark.sql import functions as F

from latetrack.operators import evaluation
from latetrack.operators.history import point_in_time_seller_history
from latetrack.operators.ordering import keyed_prefix
from latetrack.streaming import orders_stream


def test_holdout_starts_from_the_latest_of_all_clean_orders(spark):
    days = [dt.datetime(2023, 1, 5), dt.datetime(2023, 4, 20), dt.datetime(2023, 5, 10), dt.datetime(2023, 8, 1)]
    orders = spark.createDataFrame([(str(i), d) for i, d in enumerate(days)],
                                   "order_id string, order_purchase_timestamp timestamp_ntz")
    master = orders.where("order_id != '3'")  # the latest order's delay lies outside the valid range
    kept = evaluation.holdout_last_months(master, orders).collect()
    assert [r["order_id"] for r in kept] == ["2"]


def test_running_sums_survive_a_missing_time(spark):
    day = dt.datetime(2023, 1, 1)
    rows = [("p", day + dt.timedelta(days=i) if i < 3 else None, i, 1.0) for i in range(4)]
    df = spark.createDataFrame(rows, "person string, t timestamp_ntz, id int, late double")
    out = keyed_prefix(df, ["person"], ["t", "id"], {"n": F.col("late")}).orderBy("id").collect()
    assert [r["n"] for r in out] == [1.0, 2.0, 3.0, 4.0]


def test_order_without_purchase_time_has_no_prior_orders(spark):
    def at(day):
        return dt.datetime(2023, 1, day)
    rows = [("a", "s", at(1), at(2), 1), ("b", "s", at(3), at(4), 1), ("c", "s", at(20), at(22), 0),
            ("d", "s", None, at(6), 2)]
    df = spark.createDataFrame(rows, "order_id string, seller_id string, order_purchase_timestamp timestamp_ntz, "
                                     "order_delivered_customer_date timestamp_ntz, Delayed_time long")
    out = {r["order_id"]: r["prior_orders"] for r in point_in_time_seller_history(df).collect()}
    assert out == {"a": 0, "b": 1, "c": 3, "d": 0}


def test_streams_read_a_table_of_one_file_or_many(spark, data_root, tmp_path):
    source = f"{data_root}/sf0.001"
    for table, parts in (("shop_orders", 3), ("order_items", 2)):
        spark.read.parquet(f"{source}/{table}.parquet").repartition(parts).write.parquet(f"{tmp_path}/{table}.parquet")
    for job in (orders_stream.streaming_daily_late_rate, orders_stream.streaming_seller_violations):
        one, many = (sorted(map(tuple, job(spark, folder).collect())) for folder in (source, str(tmp_path)))
        assert one and one == many
