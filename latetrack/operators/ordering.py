"""Order-dependent building blocks that stay parallel on skewed or key-less data.

A plain ``Window.partitionBy(key)`` puts a whole key in one task, and a window
without a key puts the whole table in one task. The helpers here instead
range-sort the rows (which splits a hot key across many partitions), number
them with per-partition offsets, and apply windows per fixed-size block.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from latetrack.session import checkpoint_root

ROW = "_row"
PID = "_pid"


def _sort_cols(order_cols: Sequence[str | Column]) -> list[Column]:
    out = []
    for c in order_cols:
        out.append(F.col(c).asc_nulls_last() if isinstance(c, str) else c)
    return out


def global_prefix(df: DataFrame, order_cols: Sequence[str | Column],
                  weights: dict[str, Column] | None = None) -> tuple[DataFrame, dict[str, float]]:
    """Number rows in the total order ``order_cols`` and add inclusive running sums.

    Returns the frame with ``_row`` (0-based global position) and one inclusive prefix
    column per entry of ``weights``, plus the grand totals. ``order_cols`` must give a
    total order. The sorted frame is checkpointed so both passes see the same
    partitioning; only one row per partition reaches the driver.
    """
    weights = weights or {}
    checkpoint_root(df.sparkSession)
    sort = _sort_cols(order_cols)
    staged = df.withColumns({f"_w_{k}": v for k, v in weights.items()}).orderBy(*sort)
    staged = staged.withColumn(PID, F.spark_partition_id()).withColumn(
        "_mid", F.monotonically_increasing_id()).checkpoint(eager=True)
    totals_rows = (staged.groupBy(PID)
                   .agg(F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_mid0"),
                        *[F.sum(f"_w_{k}").alias(f"_t_{k}") for k in weights])
                   .orderBy(PID).collect())
    offsets = []
    run_n = 0
    run_w = {k: 0.0 for k in weights}
    for r in totals_rows:
        offsets.append((r[PID], run_n, r["_mid0"], *[run_w[k] for k in weights]))
        run_n += r["_n"]
        for k in weights:
            run_w[k] += r[f"_t_{k}"] or 0.0
    spark = df.sparkSession
    off_schema = f"{PID} int, _offrows long, _mid0 long" + "".join(f", _off_{k} double" for k in weights)
    off_df = spark.createDataFrame(offsets, off_schema)
    # One row per partition: the broadcast side is bounded by the partition count.
    out = staged.join(F.broadcast(off_df), PID).withColumn(
        ROW, F.col("_offrows") + F.col("_mid") - F.col("_mid0"))
    if weights:
        w = Window.partitionBy(PID).orderBy(ROW).rowsBetween(Window.unboundedPreceding, 0)
        out = out.withColumns({k: F.col(f"_off_{k}") + F.sum(f"_w_{k}").over(w) for k in weights})
    drop = ["_mid", "_mid0", "_offrows", PID] + [f"_off_{k}" for k in weights] + [f"_w_{k}" for k in weights]
    totals = {"rows": float(run_n), **run_w}
    return out.drop(*drop), totals


def keyed_prefix(df: DataFrame, keys: Sequence[str], order_cols: Sequence[str],
                 weights: dict[str, Column]) -> DataFrame:
    """Running sums within each key, inclusive of the current row, plus ``_key_row``.

    ``_key_row`` is the 0-based position of the row within its key. Built on
    ``global_prefix``: the per-key start offset (the global sum before the key's first
    row) is one row per key, computed by a map-side-combined aggregate and joined back,
    so the size of the largest key never decides the size of a task.
    """
    pref, _ = global_prefix(df, [*keys, *order_cols], weights)
    excl = {k: F.col(k) - F.col(f"_w_{k}") for k in weights}
    pref = pref.withColumns({f"_w_{k}": v for k, v in weights.items()})
    starts = pref.groupBy(*keys).agg(
        F.min(ROW).alias("_start_row"),
        *[F.min_by(excl[k], ROW).alias(f"_start_{k}") for k in weights])
    out = pref.join(starts, [pref[k].eqNullSafe(starts[k]) for k in keys], "left")
    for k in keys:
        out = out.drop(starts[k])
    out = out.withColumns({
        "_key_row": F.col(ROW) - F.col("_start_row"),
        **{k: F.col(k) - F.col(f"_start_{k}") for k in weights},
    })
    return out.drop("_start_row", ROW, *[f"_start_{k}" for k in weights], *[f"_w_{k}" for k in weights])


def rolling_previous(df: DataFrame, keys: Sequence[str], order_cols: Sequence[str],
                     aggs: dict[str, tuple[int, callable]], block_rows: int = 1 << 20) -> DataFrame:
    """Aggregates over the ``n`` rows before each row within ``keys`` (current row excluded).

    ``aggs`` maps an output name to ``(n, fn)`` where ``fn(frame_window)`` returns a
    Column. Rows are globally numbered in (keys, order) order, cut into blocks of
    ``block_rows``, and each block receives a copy of the last ``max n`` rows of the
    block before it, so every frame is complete inside its block. No task holds more
    than one block of rows, however skewed or few the keys are.
    """
    max_n = max(n for n, _ in aggs.values())
    block_rows = max(block_rows, max_n)
    numbered, _ = global_prefix(df, [*keys, *order_cols])
    numbered = numbered.withColumn("_block", F.floor(F.col(ROW) / block_rows)).withColumn(
        "_copy", F.lit(False))
    tail = numbered.where(F.col(ROW) % block_rows >= block_rows - max_n).withColumns(
        {"_block": F.col("_block") + 1, "_copy": F.lit(True)})
    blocks = numbered.unionByName(tail)
    base = Window.partitionBy("_block", *keys).orderBy(ROW)
    cols = {name: fn(base.rowsBetween(-n, -1)) for name, (n, fn) in aggs.items()}
    return blocks.withColumns(cols).where(~F.col("_copy")).drop("_block", "_copy", ROW)


def nearest_distance(df: DataFrame, keys: Sequence[str], value: str, tie: str, k: int, out: str,
                     block_rows: int = 1 << 20) -> DataFrame:
    """Distance from each ``value`` to its ``k``-th nearest among the other rows with the same ``keys``.

    A key with fewer other rows uses all of them; a row that is alone gets NULL. The k nearest of a
    sorted value lie in one of the k + 1 runs of k + 1 neighbours around it. Blocks of the range-sorted
    rows get a copy of the k rows on either side, so no key is ever one task.
    """
    numbered, _ = global_prefix(df, [*keys, value, tie])
    at = F.col(ROW) % block_rows
    blocks = numbered.withColumns({"_block": F.floor(F.col(ROW) / block_rows), "_copy": F.lit(False)})
    for edge, step in ((at >= block_rows - k, 1), (at < k, -1)):
        blocks = blocks.unionByName(numbered.where(edge).withColumns(
            {"_block": F.floor(F.col(ROW) / block_rows) + step, "_copy": F.lit(True)}))
    w = Window.partitionBy("_block", *keys).orderBy(ROW)
    gaps = {0: F.lit(0.0), **{j: F.lead(value, j).over(w) - F.col(value) for j in range(1, k + 1)},
            **{-j: F.col(value) - F.lag(value, j).over(w) for j in range(1, k + 1)}}
    blocks = blocks.withColumns({f"_gap{j + k}": gap for j, gap in gaps.items()})
    # With ``size`` neighbours in all, the nearest of every run of that length; NULL where a run leaves the key.
    col = lambda j: F.col(f"_gap{j + k}")
    found = []
    for size in range(k, 0, -1):
        runs = [F.when(col(-a).isNotNull() & col(size - a).isNotNull(), F.greatest(col(-a), col(size - a))) for a in range(size + 1)]
        found.append(F.least(*runs))
    return blocks.where(~F.col("_copy")).withColumn(out, F.coalesce(*found)).drop(
        "_block", "_copy", ROW, *[f"_gap{j + k}" for j in gaps])


def _distributed_quantiles(hist: DataFrame, qs: dict[str, float]) -> dict[str, dict[str, float | None]]:
    """Per-column quantiles from a (column, value, count) histogram, by running counts."""
    cum = keyed_prefix(hist, ["_col"], ["_v"], {"_cum": F.col("_c").cast("double")})
    n = hist.groupBy("_col").agg(F.sum("_c").alias("_n"))
    cum = cum.join(n, "_col")
    exprs = []
    for name, q in qs.items():
        pos = F.lit(q) * (F.col("_n") - 1)
        exprs += [F.min(F.when(F.col("_cum") > F.floor(pos), F.col("_v"))).alias(f"{name}_a"),
                  F.min(F.when(F.col("_cum") > F.ceil(pos), F.col("_v"))).alias(f"{name}_b"),
                  F.first(pos - F.floor(pos)).alias(f"{name}_f")]
    out = {}
    for r in cum.groupBy("_col").agg(*exprs).collect():
        out[r["_col"]] = {k: float(r[f"{k}_a"]) + (float(r[f"{k}_b"]) - float(r[f"{k}_a"])) * r[f"{k}_f"]
                          for k in qs}
    return out


def column_quantiles(df: DataFrame, columns: Sequence[str],
                     qs: dict[str, float]) -> dict[str, dict[str, float | None]]:
    """Exact quantiles (linear interpolation) of several numeric columns in one pass.

    The (column, value) histogram is built with a map-side-combined aggregate, and ranks are located
    on its range-sorted running counts without leaving the cluster. NULLs are ignored; an empty
    column gives NULLs.
    """
    long = df.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("_col"), F.col(c).cast("double").alias("_v")) for c in columns])))
    hist = long.where(F.col("_v").isNotNull()).groupBy("_col", "_v").agg(F.count(F.lit(1)).alias("_c"))
    found = _distributed_quantiles(hist, qs)
    return {c: found.get(c, {k: None for k in qs}) for c in columns}


def exact_quantiles(df: DataFrame, value: str, qs: dict[str, float]) -> dict[str, float | None]:
    """Exact quantiles of one column with linear interpolation between order statistics."""
    return column_quantiles(df, [value], qs)[value]


def value_at_rank(df: DataFrame, keys: Sequence[str], value: str, rank: Column, out: str) -> DataFrame:
    """The value at a 1-based rank in every group, however many rows and distinct values it has.

    ``rank`` may use the group's number of values, ``n``, which is also returned; a rank above it gives
    NULL. Rows with a NULL value or key are left out.
    """
    some = df.where(F.col(value).isNotNull()).dropna(subset=list(keys))
    counted = some.groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_c"))
    placed = keyed_prefix(counted, keys, [value], {"_upto": F.col("_c").cast("double")})
    sizes = placed.groupBy(*keys).agg(F.max("_upto").cast("bigint").alias("n"))
    return placed.join(sizes, list(keys)).groupBy(*keys, "n").agg(F.min(F.when(F.col("_upto") >= rank, F.col(value))).alias(out))


def grouped_quantiles(df: DataFrame, keys: Sequence[str], value: str, qs: dict[str, float]) -> DataFrame:
    """Exact per-group quantiles (linear interpolation) for values with few distinct levels.

    Counts (key, value) pairs with map-side aggregation first, so a hot key costs one
    row per distinct value, then locates ranks on the per-key running count.
    """
    hist = (df.where(F.col(value).isNotNull()).groupBy(*keys, value)
            .agg(F.count(F.lit(1)).alias("_c")))
    w = Window.partitionBy(*keys).orderBy(value)
    hist = hist.withColumns({
        "_cum": F.sum("_c").over(w.rowsBetween(Window.unboundedPreceding, 0)),
        "_n": F.sum("_c").over(Window.partitionBy(*keys)),
    })
    exprs = []
    for name, q in qs.items():
        pos = F.lit(q) * (F.col("_n") - 1)
        hist = hist.withColumns({f"_{name}_lo": F.floor(pos), f"_{name}_hi": F.ceil(pos),
                                 f"_{name}_f": pos - F.floor(pos)})
        exprs += [F.min(F.when(F.col("_cum") > F.col(f"_{name}_lo"), F.col(value))).alias(f"_{name}_a"),
                  F.min(F.when(F.col("_cum") > F.col(f"_{name}_hi"), F.col(value))).alias(f"_{name}_b"),
                  F.first(f"_{name}_f").alias(f"_{name}_f")]
    agg = hist.groupBy(*keys).agg(*exprs)
    return agg.select(*keys, *[
        (F.col(f"_{n}_a") + (F.col(f"_{n}_b") - F.col(f"_{n}_a")) * F.col(f"_{n}_f")).cast("double").alias(n)
        for n in qs])
