"""The check between bronze and silver: repeated rows and broken references go to quarantine.

A table's references are checked against the accepted rows of the tables they point to, so whatever
refers to a rejected row is rejected as well, however long the chain.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Column -> referenced table, whose column has the same name.
REFERENCES: dict[str, dict[str, str]] = {
    "shop_customers": {},
    "products": {},
    "sellers": {},
    "geolocation": {},
    "shop_orders": {"customer_id": "shop_customers"},
    "order_items": {"order_id": "shop_orders", "product_id": "products", "seller_id": "sellers"},
    "order_payments": {"order_id": "shop_orders"},
    "order_reviews": {"order_id": "shop_orders"},
}
REPEATED = "repeated"
COPIES_PER_TASK = 100_000
REPORT_SCHEMA = "table string, rule string, checked_rows bigint, failed_rows bigint, accepted_rows bigint"


def _check_table(name: str, rows: DataFrame, parents: dict[str, DataFrame], out_dir: str) -> list[tuple]:
    """Judge one table, write its accepted and quarantined rows, and return its lines of the report."""
    spark, columns = rows.sparkSession, rows.columns
    # Equal rows meet in partial counts before the shuffle, so any number of copies costs one row a task.
    judged = rows.groupBy(*columns).agg(F.count(F.lit(1)).alias("_copies"))
    for column, parent in parents.items():
        known = parent.select(F.col(column).alias("_known")).where("_known is not null").distinct()
        judged = judged.join(known, F.col(column) == F.col("_known"), "left").withColumn(
            f"_broken_{column}", F.col("_known").isNull()).drop("_known")
    broken = F.filter(F.array(*[F.when(F.col(f"_broken_{c}"), F.lit(c)) for c in parents]).cast("array<string>"), lambda r: r.isNotNull())
    judged.select(*columns, "_copies", broken.alias("failed_rules")).write.mode("overwrite").parquet(f"{out_dir}/judged/{name}")
    judged = spark.read.parquet(f"{out_dir}/judged/{name}")
    good = F.size("failed_rules") == 0
    judged.where(good).select(*columns).write.mode("overwrite").parquet(f"{out_dir}/accepted/{name}")
    # Very many copies of one row are dealt out in parts, one row for each part, before they are written.
    parts = judged.where("_copies > 1").withColumn("_part", F.explode(F.sequence(F.lit(0), F.expr(f"(_copies - 2) div {COPIES_PER_TASK}"))))
    size = F.least(F.lit(COPIES_PER_TASK), F.col("_copies") - 1 - F.col("_part") * COPIES_PER_TASK).cast("int")
    copies = parts.withColumn("_size", size).repartition("_part", columns[0]).withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_size"))))
    rejected = judged.where(~good).select(*columns, "failed_rules").unionByName(
        copies.select(*columns, F.array(F.lit(REPEATED)).alias("failed_rules")))
    rejected.write.mode("overwrite").parquet(f"{out_dir}/quarantine/{name}")
    seen = judged.agg(F.coalesce(F.sum("_copies"), F.lit(0)).alias("rows"), F.count(F.lit(1)).alias("distinct"), F.count_if(good).alias("accepted"),
                      *[F.count_if(F.array_contains("failed_rules", c)).alias(c) for c in parents]).first()
    return [(name, REPEATED, seen["rows"], seen["rows"] - seen["distinct"], seen["accepted"]),
            *[(name, c, seen["distinct"], seen[c], seen["accepted"]) for c in parents]]


def gate_tables(spark: SparkSession, tables: dict[str, DataFrame], out_dir: str,
                references: dict[str, dict[str, str]] | None = None, parallelism: int = 4) -> DataFrame:
    """Check every table and report checked, failed and accepted rows per rule.

    Of rows that are equal in all columns (NULL and NaN equal themselves) one passes. Passing rows then
    need every reference among the accepted rows of the referenced table; NULL never is. Accepted rows
    go to ``<out_dir>/accepted/<table>`` and every other row once to ``<out_dir>/quarantine/<table>``,
    with the rules it failed in ``failed_rules``; together they are the rows that came in.
    """
    references = REFERENCES if references is None else references
    report, done = [], set()
    while len(done) < len(tables):
        ready = [n for n in tables if n not in done and set(references[n].values()) <= done]
        if not ready:
            raise ValueError(f"references lead in a circle or out of the given tables: {sorted(set(tables) - done)}")
        with ThreadPoolExecutor(max_workers=parallelism) as pool:
            jobs = [pool.submit(_check_table, n, tables[n], {c: spark.read.parquet(f"{out_dir}/accepted/{p}")
                                                             for c, p in references[n].items()}, out_dir) for n in ready]
            report += [line for job in jobs for line in job.result()]
        done |= set(ready)
    return spark.createDataFrame(report, REPORT_SCHEMA)


def accepted_tables(spark: SparkSession, out_dir: str, names: list[str]) -> dict[str, DataFrame]:
    """The rows that passed, table by table, as promotion to silver takes them."""
    return {n: spark.read.parquet(f"{out_dir}/accepted/{n}") for n in names}
