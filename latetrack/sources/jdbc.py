"""Database tables as sources and sinks over JDBC.

Reads are split into parallel range queries on a numeric partition column, so a large
table is read by many tasks; writes use multi-row batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

DEFAULT_BATCH_ROWS = 5000


def read_table(spark: SparkSession, url: str, table: str, properties: dict | None = None,
               partition_column: str | None = None, num_partitions: int = 8) -> DataFrame:
    """A whole database table; with ``partition_column`` the read is split into range queries.

    The bounds come from one ``min``/``max`` aggregate that is pushed down to the
    database, with column names quoted the way the database's dialect needs.
    """
    from pyspark.sql import functions as F
    props = dict(properties or {})
    if partition_column is None:
        return spark.read.jdbc(url, table, properties=props)
    probe = spark.read.jdbc(url, table, properties={**props, "pushDownAggregate": "true"})
    lo, hi = probe.agg(F.min(partition_column), F.max(partition_column)).first()
    if lo is None:
        return spark.read.jdbc(url, table, properties=props)
    return spark.read.jdbc(url, table, column=partition_column, lowerBound=int(lo), upperBound=int(hi) + 1,
                           numPartitions=num_partitions, properties=props)


def write_table(df: DataFrame, url: str, table: str, mode: str = "append", properties: dict | None = None,
                batch_rows: int = DEFAULT_BATCH_ROWS) -> None:
    """Append to or replace a database table in multi-row batches, one connection per task."""
    props = {"batchsize": str(batch_rows), **(properties or {})}
    df.write.jdbc(url, table, mode=mode, properties=props)
