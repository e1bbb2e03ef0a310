"""Layered storage: raw exports land as source tables, then bronze (cleaned, incremental) and silver.

Each layer is a folder of Parquet tables named after the tables. Plain Parquet has no
transactions, so one writer per table is assumed.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from latetrack.operators.cleaning import clean_table, kept_rows
from latetrack.sources.tables import LAYER_CODEC, RAW_SCHEMAS, TABLE_KEYS


def read_csv_export(spark: SparkSession, path: str, name: str) -> DataFrame:
    """A headered, quoted CSV export with multi-line values, read with its declared schema.

    Dates stay text; blanks are kept as blanks rather than being turned into NULLs or
    trimmed, so values survive byte for byte.
    """
    return (spark.read.schema(RAW_SCHEMAS[name]).option("header", True).option("multiLine", True)
            .option("quote", '"').option("escape", '"').option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False).csv(path))


def write_csv_export(df: DataFrame, path: str) -> None:
    """Write a table as a headered, quoted CSV export (the inverse of ``read_csv_export``)."""
    (df.write.mode("overwrite").option("header", True).option("quote", '"').option("escape", '"')
     .option("ignoreLeadingWhiteSpace", False)
     .option("ignoreTrailingWhiteSpace", False).csv(path))


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, asked of the Hadoop file system that serves the path."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


def read_table(spark: SparkSession, layer_dir: str, name: str) -> DataFrame | None:
    """A stored layer table, or ``None`` when it has never been written (or holds no data file)."""
    path = f"{layer_dir}/{name}"
    if not path_exists(spark, path):
        return None
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def land_sources(spark: SparkSession, inputs: dict[str, tuple[str, str]], source_dir: str) -> DataFrame:
    """Replace each source table with its export and report stored rows per file.

    ``inputs`` maps a table name to ``(path, format)`` with format 'csv' or 'parquet'.
    An input that does not exist is skipped and gets no report row. The row count is
    read back from the stored table.
    """
    rows = []
    for name, (path, fmt) in inputs.items():
        if not path_exists(spark, path):
            continue
        try:
            if fmt == "csv":
                df = read_csv_export(spark, path, name)
            else:
                df = spark.read.schema(RAW_SCHEMAS[name]).parquet(path)
            df.write.mode("overwrite").parquet(f"{source_dir}/{name}", compression=LAYER_CODEC)
        except AnalysisException:
            continue
        stored = spark.read.parquet(f"{source_dir}/{name}").count()
        rows.append((path.rstrip("/").rsplit("/", 1)[-1], name, stored, "success"))
    return spark.createDataFrame(rows, "file string, table string, rows bigint, status string")


def _null_safe_anti(df: DataFrame, existing: DataFrame, keys: list[str]) -> DataFrame:
    ex = existing.select(*[F.col(k).alias(f"_k_{k}") for k in keys]).distinct()
    cond = [df[k].eqNullSafe(ex[f"_k_{k}"]) for k in keys]
    return df.join(ex, cond, "left_anti")


def load_bronze_table(spark: SparkSession, name: str, source: DataFrame, bronze_dir: str,
                      run_time=None) -> dict:
    """Clean one source table, append rows whose key is not yet in bronze, and count each step.

    Keys match NULL to NULL. Rows repeated within the run are all appended; changed rows
    whose key is already loaded are ignored. A table without a key is appended whole.
    Source and kept rows are counted in one aggregate, and appended rows are counted by
    an observation taken during the write, so the new rows are computed exactly once.
    The anti join lists the bronze files when it is planned, before the append starts.
    """
    keys = TABLE_KEYS.get(name)
    counts = source.agg(F.count(F.lit(1)).alias("n"), F.count_if(kept_rows(name, source)).alias("kept")).first()
    source_records, kept = counts["n"], counts["kept"]
    if source_records == 0:
        return {"table": name, "source_records": 0, "cleaned_records": 0, "existing_records": 0,
                "new_records": 0, "loaded_records": 0, "status": "empty_source"}
    cleaned = clean_table(name, source)
    existing = read_table(spark, bronze_dir, name)
    existing_records = existing.select(*keys).distinct().count() if (existing is not None and keys) else 0
    new = _null_safe_anti(cleaned, existing, keys) if (existing is not None and keys) else cleaned
    stamp = F.lit(run_time).cast("timestamp") if run_time is not None else F.current_timestamp()
    new = new.withColumns({"ingestion_date": stamp, "source_table": F.lit(name)})
    seen = Observation(f"bronze_{name}")
    new.observe(seen, F.count(F.lit(1)).alias("rows")).write.mode("append").parquet(
        f"{bronze_dir}/{name}", compression=LAYER_CODEC)
    new_records = int(seen.get.get("rows", 0))
    return {"table": name, "source_records": source_records, "cleaned_records": source_records - kept,
            "existing_records": existing_records, "new_records": new_records, "loaded_records": new_records,
            "status": "success" if new_records else "up_to_date"}


LOAD_REPORT_SCHEMA = ("table string, source_records bigint, cleaned_records bigint, existing_records bigint, "
                      "new_records bigint, loaded_records bigint, status string")


def load_bronze(spark: SparkSession, sources: dict[str, DataFrame], bronze_dir: str) -> DataFrame:
    """Incrementally load every source table into bronze, side by side; one report row per table."""
    with ThreadPoolExecutor(max_workers=4) as pool:
        rows = list(pool.map(lambda item: load_bronze_table(spark, *item, bronze_dir), sources.items()))
    cols = ["table", "source_records", "cleaned_records", "existing_records", "new_records", "loaded_records",
            "status"]
    return spark.createDataFrame([tuple(r[c] for c in cols) for r in rows], LOAD_REPORT_SCHEMA)


def with_total_row(report: DataFrame, count_cols: list[str]) -> DataFrame:
    """The per-table rows plus one row with a NULL table holding the column totals."""
    total = report.agg(*[F.sum(c).cast("bigint").alias(c) for c in count_cols]).select(
        F.lit(None).cast("string").alias("table"), *count_cols)
    return report.select("table", *count_cols).unionByName(total)


def promote_to_silver(spark: SparkSession, bronze_dir: str, silver_dir: str, names: list[str],
                      extra: dict[str, DataFrame] | None = None) -> DataFrame:
    """Copy bronze tables unchanged into silver (replacing them) and report rows per table and in total."""
    rows = []
    for name in names:
        df = read_table(spark, bronze_dir, name)
        if df is None:
            continue
        df.write.mode("overwrite").parquet(f"{silver_dir}/{name}", compression=LAYER_CODEC)
        rows.append((name, spark.read.parquet(f"{silver_dir}/{name}").count()))
    for name, df in (extra or {}).items():
        df.write.mode("overwrite").parquet(f"{silver_dir}/{name}", compression=LAYER_CODEC)
        rows.append((name, spark.read.parquet(f"{silver_dir}/{name}").count()))
    report = spark.createDataFrame(rows, "table string, rows_processed bigint")
    return with_total_row(report, ["rows_processed"])


LAYERS = ["source", "bronze", "silver", "gold"]


def register_layers(spark: SparkSession, root: str, prefix: str = "latetrack") -> dict[str, str]:
    """Create one catalog database per layer, located in ``<root>/<layer>``, and register the
    Parquet tables found there, so layers can be read with ``spark.table('<db>.<table>')``.

    Returns ``{layer: database}``. Existing databases and tables are kept.
    """
    created = {}
    for layer in LAYERS:
        db = f"{prefix}_{layer}"
        location = f"{root.rstrip('/')}/{layer}"
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {db} LOCATION '{location}'")
        created[layer] = db
        for name in list(RAW_SCHEMAS) + ["master_table", "features", "geolocation"]:
            path = f"{location}/{name}"
            if name in RAW_SCHEMAS or layer == "gold":
                if path_exists(spark, path):
                    spark.sql(f"CREATE TABLE IF NOT EXISTS {db}.{name} USING parquet LOCATION '{path}'")
    return created


def create_orders_table(spark: SparkSession, database: str) -> None:
    """The typed orders table of a layer: text ids and status, zone-less timestamps."""
    spark.sql(f"""CREATE TABLE IF NOT EXISTS {database}.orders_typed (
        order_id STRING, customer_id STRING, order_status STRING,
        order_purchase_timestamp TIMESTAMP_NTZ, order_approved_at TIMESTAMP_NTZ,
        order_delivered_carrier_date TIMESTAMP_NTZ, order_delivered_customer_date TIMESTAMP_NTZ,
        order_estimated_delivery_date TIMESTAMP_NTZ) USING parquet""")
