"""Tables behind the report charts: equal-width histograms and box-plot statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from latetrack.operators.ordering import exact_quantiles


def histogram(df: DataFrame, value: str, bins: int = 60) -> DataFrame:
    """Equal-width bins from min to max (the last bin closed), with the mean and exact median.

    Every bin is returned, empty ones with count 0; NULL values are dropped.
    """
    spark = df.sparkSession
    x = df.where(F.col(value).isNotNull()).select(F.col(value).cast("double").alias("x"))
    stats = x.agg(F.min("x").alias("lo"), F.max("x").alias("hi"), F.avg("x").alias("mean")).collect()[0]
    lo, hi, mean = stats["lo"], stats["hi"], stats["mean"]
    median = exact_quantiles(x, "x", {"m": 0.5})["m"]
    grid = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    if lo is None:
        return grid.select("bin", F.lit(None).cast("double").alias("lower"), F.lit(None).cast("double").alias("upper"),
                           F.lit(0).cast("bigint").alias("count"), F.lit(None).cast("double").alias("mean"),
                           F.lit(None).cast("double").alias("median"))
    width = (hi - lo) / bins
    if width > 0:
        idx = F.least(F.floor((F.col("x") - F.lit(lo)) / F.lit(width)) + 1, F.lit(bins)).cast("int")
    else:
        idx = F.lit(1)
    counts = x.groupBy(idx.alias("bin")).agg(F.count(F.lit(1)).alias("count"))
    return grid.join(counts, "bin", "left").orderBy("bin").select(
        "bin", (F.lit(lo) + (F.col("bin") - 1) * F.lit(width)).alias("lower"),
        (F.lit(lo) + F.col("bin") * F.lit(width)).alias("upper"),
        F.coalesce("count", F.lit(0)).cast("bigint").alias("count"),
        F.lit(mean).cast("double").alias("mean"), F.lit(median).cast("double").alias("median"))


def box_summary(df: DataFrame, series: dict[str, str]) -> DataFrame:
    """Quartiles, 1.5-IQR whiskers, outlier count, mean and n for each named series."""
    spark = df.sparkSession
    rows = []
    for name, c in series.items():
        x = df.where(F.col(c).isNotNull()).select(F.col(c).cast("double").alias("x"))
        q = exact_quantiles(x, "x", {"q1": 0.25, "median": 0.5, "q3": 0.75})
        if q["q1"] is None:
            rows.append((name, 0, None, None, None, None, None, None, 0, None))
            continue
        iqr = q["q3"] - q["q1"]
        lo_f, hi_f = q["q1"] - 1.5 * iqr, q["q3"] + 1.5 * iqr
        r = x.agg(F.count(F.lit(1)).alias("n"), F.min(F.when(F.col("x") >= lo_f, F.col("x"))).alias("lw"),
                  F.max(F.when(F.col("x") <= hi_f, F.col("x"))).alias("uw"), F.avg("x").alias("mean")).collect()[0]
        out = x.where((F.col("x") < r["lw"]) | (F.col("x") > r["uw"])).count()
        rows.append((name, r["n"], q["q1"], q["median"], q["q3"], iqr, r["lw"], r["uw"], out, r["mean"]))
    return spark.createDataFrame(rows, "series string, n bigint, q1 double, median double, q3 double, iqr double, "
                                       "lower_whisker double, upper_whisker double, outliers bigint, mean double")
