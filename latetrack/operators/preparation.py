"""Feature preparation and screening: encoding, target transform, variance and correlation screens,
interaction and power features, robust scaling, profiles and mutual information.

Statistics over many columns are computed in one aggregate; per-feature exact
quantiles come from one (feature, value) histogram.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from latetrack.functions.expressions import seeded_unit_hash
from latetrack.operators.ordering import column_quantiles, keyed_prefix, nearest_distance
from latetrack.operators.orders import TARGET
from latetrack.session import staged

LOW_STD_THRESHOLD = 0.01
CORRELATION_THRESHOLD = 0.003
SKEW_LIMIT = 1.0


def sample_skewness(c: str | Column) -> Column:
    """Bias-corrected sample skewness (1, 2, 3, 4, 20 gives 2.125); NULL below 3 values or for a constant."""
    c = F.col(c) if isinstance(c, str) else c
    n = F.count(c)
    g1 = F.try_divide(F.avg(F.pow(c, 3)) - 3 * F.avg(c) * F.avg(F.pow(c, 2)) + 2 * F.pow(F.avg(c), 3),
                      F.pow(F.var_pop(c), 1.5))
    return F.when((n >= 3) & (F.var_pop(c) > 0), g1 * F.sqrt(n * (n - 1)) / (n - 2))


def abs_corr(x: str | Column, y: str | Column) -> Column:
    """|Pearson correlation| over pairwise non-NULL rows; NULL (never an error) when undefined."""
    x = F.col(x) if isinstance(x, str) else x
    y = F.col(y) if isinstance(y, str) else y
    both = x.isNotNull() & y.isNotNull()
    xs, ys = F.when(both, x), F.when(both, y)
    den = F.stddev_samp(xs) * F.stddev_samp(ys)
    return F.abs(F.when(den > 0, F.covar_samp(xs, ys) / den))


def one_hot_indicators(df: DataFrame, columns: Sequence[str], optional: Sequence[str] = (),
                       max_levels: int = 50, key: str = "order_id") -> DataFrame:
    """Sparse one-hot encoding: one (key, source_column, indicator) row per value set to 1.

    For each column the smallest non-NULL value is the dropped reference level; every
    other value v sets '<column>_<v>'. Columns in ``optional`` are encoded only when they
    have at most ``max_levels`` distinct non-NULL values. Only one reference value per
    column reaches the driver; the vocabulary itself never does.
    """
    cols = list(columns) + list(optional)
    stats = df.agg(*[F.min(c).alias(f"min_{c}") for c in cols],
                   *[F.count_distinct(c).alias(f"n_{c}") for c in optional]).collect()[0]
    use = list(columns) + [c for c in optional if stats[f"n_{c}"] <= max_levels]
    parts = []
    for c in use:
        ref = stats[f"min_{c}"]
        if ref is None:
            continue
        v = F.col(c).cast("string")
        parts.append(df.where(F.col(c).isNotNull() & (F.col(c) != F.lit(ref))).select(
            key, F.lit(c).alias("source_column"), F.concat(F.lit(f"{c}_"), v).alias("indicator")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def target_skew_transform(df: DataFrame, y: str = TARGET, limit: float = SKEW_LIMIT) -> dict:
    """Decide on a log transform of the target from its bias-corrected skewness.

    Returns ``skewness, applied, type, shift, new_skewness``: 'log1p' when the minimum
    is at least 0, else 'log1p_shift' with shift |min| + 1; predictions map back with
    exp(t) - 1 - shift.
    """
    row = df.agg(sample_skewness(y).alias("s"), F.min(y).alias("mn")).collect()[0]
    skew, mn = row["s"], row["mn"]
    applied = skew is not None and abs(skew) > limit
    kind, shift = None, 0.0
    new_skew = skew
    if applied:
        kind = "log1p" if mn >= 0 else "log1p_shift"
        shift = 0.0 if mn >= 0 else abs(float(mn)) + 1.0
        new_skew = df.agg(sample_skewness(F.log1p(F.col(y) + F.lit(shift))).alias("s")).collect()[0]["s"]
    return {"skewness": skew, "applied": bool(applied), "type": kind, "shift": shift, "new_skewness": new_skew}


def apply_target_transform(df: DataFrame, meta: dict, y: str = TARGET, out: str = "target_transformed") -> DataFrame:
    """The transformed label as a separate column (the raw target is kept for reports)."""
    if not meta["applied"]:
        return df.withColumn(out, F.col(y).cast("double"))
    return df.withColumn(out, F.log1p(F.col(y) + F.lit(meta["shift"])))


def invert_target_transform(c: Column, meta: dict) -> Column:
    """Map a prediction of the transformed label back to days."""
    return F.expm1(c) - F.lit(meta["shift"]) if meta["applied"] else c


def low_variance(df: DataFrame, features: Sequence[str], threshold: float = LOW_STD_THRESHOLD) -> DataFrame:
    """Sample std of each feature and whether it falls below the threshold (NULL std is kept)."""
    row = df.agg(*[F.stddev_samp(f).alias(f) for f in features]).collect()[0]
    data = [(f, row[f], bool(row[f] is not None and row[f] < threshold)) for f in features]
    return df.sparkSession.createDataFrame(data, "feature string, std double, dropped boolean")


def correlation_ranking(df: DataFrame, features: Sequence[str], y: str = TARGET, zero_fill: bool = True) -> list:
    """``[(feature, abs_corr)]`` sorted by abs_corr descending, NULL last, ties by name."""
    col = (lambda f: F.coalesce(F.col(f).cast("double"), F.lit(0.0))) if zero_fill else (lambda f: F.col(f))
    row = df.agg(*[abs_corr(col(f), F.col(y).cast("double")).alias(f) for f in features]).collect()[0]
    pairs = [(f, row[f]) for f in features]
    return sorted(pairs, key=lambda p: (p[1] is None, -(p[1] or 0.0), p[0]))


def correlation_screen(df: DataFrame, features: Sequence[str], y: str = TARGET,
                       threshold: float = CORRELATION_THRESHOLD) -> DataFrame:
    """abs_corr with the target on zero-filled features, rank, and whether it passes the threshold."""
    ranked = correlation_ranking(df, features, y, zero_fill=True)
    data = [(f, c, i + 1, bool(c is not None and c >= threshold)) for i, (f, c) in enumerate(ranked)]
    return df.sparkSession.createDataFrame(data, "feature string, abs_corr double, rank int, kept boolean")


def top_correlated(df: DataFrame, features: Sequence[str], n: int, y: str = TARGET) -> list[str]:
    """The ``n`` features most correlated with the target over pairwise non-NULL rows."""
    ranked = correlation_ranking(df, features, y, zero_fill=False)
    return [f for f, c in ranked if c is not None][:n]


def interaction_sql(top: Sequence[str]) -> dict[str, str]:
    """SQL of ``a_x_b`` and ``a_div_b`` for each pair in rank order (0 when b is 0, NULL when either is NULL)."""
    out = {}
    for a, b in itertools.combinations(top, 2):
        x, y = f"CAST(`{a}` AS DOUBLE)", f"CAST(`{b}` AS DOUBLE)"
        out[f"{a}_x_{b}"] = f"{x} * {y}"
        out[f"{a}_div_{b}"] = f"CASE WHEN {x} IS NULL OR {y} IS NULL THEN NULL WHEN {y} = 0 THEN 0D ELSE {x} / {y} END"
    return out


def interaction_columns(top: Sequence[str]) -> dict[str, Column]:
    """The interactions of ``interaction_sql`` as columns."""
    return {name: F.expr(sql) for name, sql in interaction_sql(top).items()}


def polynomial_sql(top: Sequence[str], degree: int = 3) -> dict[str, str]:
    """SQL of ``f_squared`` and, for degree 3 or more, ``f_cubed``."""
    out = {}
    for f in top:
        x = f"CAST(`{f}` AS DOUBLE)"
        out[f"{f}_squared"] = f"{x} * {x}"
        if degree >= 3:
            out[f"{f}_cubed"] = f"{x} * {x} * {x}"
    return out


def polynomial_columns(top: Sequence[str], degree: int = 3) -> dict[str, Column]:
    """The powers of ``polynomial_sql`` as columns."""
    return {name: F.expr(sql) for name, sql in polynomial_sql(top, degree).items()}


def long_features(df: DataFrame, columns: dict[str, Column], key: str = "order_id") -> DataFrame:
    """One (key, feature, value) row per derived column, from one projection."""
    return df.select(key, F.inline(F.array(*[
        F.struct(F.lit(name).alias("feature"), expr.alias("value")) for name, expr in columns.items()])))


def robust_scale_sql(df: DataFrame, features: Sequence[str]) -> dict[str, str]:
    """SQL of ``(x - median) / IQR`` per feature, with the exact quantiles of ``df`` as constants.

    An IQR of 0 is replaced by 1; a feature without values is only cast. NULL stays NULL.
    """
    stats = column_quantiles(df, features, {"p25": 0.25, "median": 0.5, "p75": 0.75})
    out = {}
    for f in features:
        x, r = f"CAST(`{f}` AS DOUBLE)", stats[f]
        if r["median"] is None:
            out[f] = x
        else:
            out[f] = f"({x} - ({r['median']!r}D)) / {(r['p75'] - r['p25']) or 1.0!r}D"
    return out


def robust_scale(df: DataFrame, features: Sequence[str], key: str = "order_id") -> DataFrame:
    """``(x - median) / IQR`` per feature, the IQR replaced by 1 when it is 0; NULL stays NULL."""
    return df.select(key, *[F.expr(sql).alias(f) for f, sql in robust_scale_sql(df, features).items()])


def feature_profile(df: DataFrame, features: Sequence[str], y: str = TARGET) -> DataFrame:
    """Null count and share, std, low-std flag, pairwise abs_corr and its rank per feature."""
    row = df.agg(F.count(F.lit(1)).alias("_rows"),
                 *[F.count_if(F.col(f).isNull()).alias(f"n_{f}") for f in features],
                 *[F.stddev_samp(f).alias(f"s_{f}") for f in features],
                 *[abs_corr(F.col(f).cast("double"), F.col(y).cast("double")).alias(f"c_{f}") for f in features]
                 ).collect()[0]
    rows = row["_rows"]
    ranked = sorted(features, key=lambda f: (row[f"c_{f}"] is None, -(row[f"c_{f}"] or 0.0), f))
    rank = {f: i + 1 for i, f in enumerate(ranked)}
    data = []
    for f in features:
        s, c = row[f"s_{f}"], row[f"c_{f}"]
        data.append((f, int(row[f"n_{f}"]), 100.0 * row[f"n_{f}"] / rows if rows else None, s,
                     bool(s is not None and s < LOW_STD_THRESHOLD), c, rank[f], bool(c is not None and rank[f] <= 10)))
    return df.sparkSession.createDataFrame(
        data, "feature string, null_count bigint, null_pct double, std double, low_std boolean, abs_corr double, "
              "corr_rank int, in_top10 boolean")


def _digamma(n, log=F.log):
    """Digamma of a positive number: its asymptotic series, moved up by six where it is exact to 1e-9."""
    x = n + 6
    series = log(x) - 1 / (2 * x) - 1 / (12 * x * x) + 1 / (120 * x**4) - 1 / (252 * x**6)
    return series - sum((1 / (n + i) for i in range(1, 6)), 1 / n)


RANGE_SCHEMA = ("feature int, values array<double>, low double, high double, settled double, "
                "open array<struct<_y: bigint, _v: double, _d: double, _edge: boolean>>")


def _neighbour_counts(k: int):
    """Summarises one range of sorted values per feature, for ``mutual_information``.

    ``settled`` sums the digamma of the counts that the range decides alone. ``open`` holds the rows that it
    cannot: those near its ends among their label (``_edge``), with the neighbours they may need, and those
    whose distance ``_d`` reaches beyond the range.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        batches = list(batches)
        cells = pd.concat(batches) if batches else pd.DataFrame({"feature": [], "_y": [], "_v": []})
        for feature, rows in cells.groupby("feature"):
            rows = rows.sort_values(["_y", "_v"])
            y, v = rows["_y"].to_numpy(), rows["_v"].to_numpy()
            values = np.sort(v)
            first = np.flatnonzero(np.append(True, y[1:] != y[:-1]))
            size = np.diff(np.append(first, len(y)))
            at = np.arange(len(y)) - np.repeat(first, size)
            end = np.minimum(at, np.repeat(size, size) - 1 - at)
            # The k nearest lie in one of the runs of k + 1 neighbours around a value.
            inner = np.flatnonzero(end >= k)
            d = np.full(len(v), np.nan)
            d[inner] = np.min([np.maximum(v[inner] - v[inner - a], v[inner + k - a] - v[inner]) for a in range(k + 1)], axis=0)
            alone = (v - d >= values[0]) & (v + d <= values[-1])
            inside = np.searchsorted(values, (v + d)[alone], "left") - np.searchsorted(values, (v - d)[alone], "right")
            rest = np.flatnonzero(~alone | (end < 2 * k))
            # A settled row that is only a neighbour to others has no distance here.
            reach = np.where(alone, np.nan, d)
            yield pd.DataFrame({
                "feature": [feature], "values": [values], "low": [values[0]], "high": [values[-1]],
                "settled": [_digamma(np.maximum(inside, 1.0), np.log).sum()],
                "open": [[{"_y": int(y[i]), "_v": v[i], "_d": None if np.isnan(reach[i]) else reach[i], "_edge": bool(end[i] < k)} for i in rest]]})

    return run


def _count_inside(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """How many of a range's values lie within each of the intervals asked of it."""
    for batch in batches:
        for feature, values, asked in zip(batch["feature"], batch["values"], batch["asked"], strict=True):
            low, high = (np.array([a[end] for a in asked]) for end in ("low", "high"))
            n = np.searchsorted(values, high, "left") - np.searchsorted(values, low, "right")
            yield pd.DataFrame({"feature": feature, "id": [a["id"] for a in asked], "n": np.maximum(n, 0)})


def mutual_information(df: DataFrame, features: Sequence[str], y: str = TARGET, neighbours: int = 3,
                       noise: float = 1e-10, key: str = "order_id", range_rows: int = 1 << 18) -> DataFrame:
    """Mutual information (nats) between each feature and the whole-day target, by nearest neighbours.

    Each value's distance to its third-nearest among rows with the same target is compared with how many
    rows of any target lie nearer than that: the fewer, the more the feature tells. NULL counts as 0,
    and values get noise far below their size, drawn from the key, so that ties do not distort the
    distances. Rows whose target occurs once are left out; the result is never below 0.

    Values are shuffled once, into ranges of about ``range_rows``, and a range settles nearly all of its rows
    alone. Only rows whose neighbours lie across its ends, a few per target and range, are looked up in others.
    """
    spark = df.sparkSession
    names = spark.createDataFrame(list(enumerate(features)), "_f int, feature string")
    sizes = df.groupBy(F.xxhash64(y).alias("_y")).agg(F.count(F.lit(1)).cast("double").alias("n")).where("n > 1")
    n, k = F.col("n"), F.least(F.col("n") - 1, F.lit(float(neighbours)))
    labels = sizes.agg(F.sum("n").alias("all"), (F.sum(n * _digamma(n)) / F.sum("n")).alias("own"), (F.sum(n * _digamma(k)) / F.sum("n")).alias("k")).first()
    if not labels["all"]:
        return names.select("feature", F.lit(0.0).alias("mutual_information"))
    scale = df.agg(*[F.avg(F.abs(F.coalesce(F.col(f"`{f}`").cast("double"), F.lit(0.0)))).alias(f) for f in features]).first()
    cells = []
    for i, f in enumerate(features):
        jitter = (seeded_unit_hash(key, i) - 0.5) * (noise * max(1.0, scale[f] or 0.0))
        cells.append(F.struct(F.lit(i).alias("feature"), (F.nanvl(F.coalesce(F.col(f"`{f}`").cast("double"), F.lit(0.0)), F.lit(0.0)) + jitter).alias("_v")))
    long = df.withColumn("_y", F.xxhash64(y)).join(sizes.select("_y"), "_y", "left_semi").select("_y", F.inline(F.array(*cells)))
    parts = math.ceil(labels["all"] * len(features) / range_rows)
    ranges = staged(long.repartitionByRange(parts, "feature", "_v").select("feature", "_y", "_v")
                    .mapInPandas(_neighbour_counts(neighbours), RANGE_SCHEMA), "value-ranges")
    left = ranges.select("feature", F.inline("open"))
    ends = nearest_distance(left.withColumn("_known", F.col("_d")), ["feature", "_y"], "_v", "_known", neighbours, "_far")
    reach = F.when(F.col("_edge"), F.col("_far")).otherwise(F.col("_d"))
    asked = staged(ends.withColumn("_d", reach).where("_d is not null").select(
        F.monotonically_increasing_id().alias("id"), "feature", (F.col("_v") - F.col("_d")).alias("low"), (F.col("_v") + F.col("_d")).alias("high")), "open-intervals")
    # A range is known by its feature and lowest value; only those that an interval touches are read.
    bounds = ranges.select("feature", F.col("low").alias("_low"), F.col("high").alias("_high"))
    touched = asked.join(F.broadcast(bounds), "feature").where("low < _high and high > _low")
    touched = staged(touched.groupBy("feature", "_low", "_high").agg(F.collect_list(F.struct("id", "low", "high")).alias("asked")), "asked-ranges")
    counts = (ranges.select("feature", F.col("low").alias("_low"), F.col("high").alias("_high"), "values").join(touched, ["feature", "_low", "_high"])
              .select("feature", "values", "asked").mapInPandas(_count_inside, "feature int, id long, n long").groupBy("id").agg(F.sum("n").alias("n")))
    # Where all neighbours are equal, the interval is empty and holds at least the value itself.
    late = asked.join(counts, "id", "left").select("feature", _digamma(F.greatest(F.coalesce("n", F.lit(0)), F.lit(1)).cast("double")).alias("settled"))
    near = ranges.select("feature", "settled").unionByName(late).groupBy("feature").agg((F.sum("settled") / labels["all"]).alias("near"))
    total = F.lit(labels["k"] - labels["own"]) + _digamma(F.lit(labels["all"]))
    return names.join(near.withColumnRenamed("feature", "_f"), "_f").select("feature", F.greatest(total - F.col("near"), F.lit(0.0)).alias("mutual_information"))


def rank_table(pairs: list[tuple[str, float | None]], score: str, spark) -> DataFrame:
    """``feature, <score>, rank`` with rank 1 for the largest score, NULL last, ties by name."""
    ranked = sorted(pairs, key=lambda p: (p[1] is None or math.isnan(p[1]), -(p[1] or 0.0), p[0]))
    return spark.createDataFrame([(f, s, i + 1) for i, (f, s) in enumerate(ranked)],
                                 f"feature string, {score} double, rank int")
