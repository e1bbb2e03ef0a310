"""Numbered rows and graph components shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from latetrack.session import checkpoint_root, staged

SPACES = r"[\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Words separated by ASCII white space; 0 for null."""
    edges = sum(((F.substring(text, at, 1).rlike(SPACES)).cast("long") for at in (1, -1)), F.lit(0))
    return F.when(F.length(text) > 0, F.size(F.split(text, SPACES)) - edges).otherwise(0).cast("long")


def held_fold(doc_id: Column, folds: int) -> Column:
    """Fold number of a document: crc32 of its id as text, modulo ``folds`` (null id: 0)."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % folds, F.lit(0)).cast("int")


def numbered(df: DataFrame, order: list[Column], label: str, row: str = "row") -> tuple[DataFrame, int]:
    """Number rows from 0 in the order of ``order`` without a global window.

    The sorted rows are written once; a row's number is its position in its file plus the rows in
    the files before it, so only one count per file passes through the driver. Returns the frame
    and the number of rows.
    """
    sorted_rows = staged(df.orderBy(*order).withColumn("_part", F.spark_partition_id()), label)
    placed = sorted_rows.select("*", F.col("_metadata.row_index").alias("_at"))
    counts = placed.groupBy("_part").agg(F.count(F.lit(1)).alias("n")).orderBy("_part").collect()
    offsets, total = [], 0
    for part, n in counts:
        offsets.append((part, total))
        total += n
    starts = df.sparkSession.createDataFrame(offsets, "_part int, _before long")
    # One row per written file: as small as the list of tasks that the driver keeps anyway.
    out = placed.join(F.broadcast(starts), "_part").withColumn(row, F.col("_before") + F.col("_at"))
    return out.drop("_part", "_before", "_at"), total


def components(edges: DataFrame) -> DataFrame:
    """Smallest reachable vertex of every vertex that has an edge, as (``id``, ``component``).

    ``edges`` has long columns ``a`` and ``b``. Alternates two steps until nothing changes: hand
    every larger neighbour, then every smaller one, to the smallest neighbour. Minima are combined
    before the shuffle and joined back, so a vertex with very many edges never fills one task.
    """
    checkpoint_root(edges.sparkSession)
    links = (edges.where(F.col("a") != F.col("b"))
             .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint())
    seen = None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        links = (both.join(low, "a").where((F.col("b") > F.col("a")) & (F.col("b") != F.col("low")))
                 .select(F.col("b").alias("a"), F.col("low").alias("b")).distinct())
        low = links.groupBy("a").agg(F.min("b").alias("low"))
        moved = links.join(low, "a").select(
            F.explode(F.array(F.struct("a", F.col("low").alias("b")), F.struct(F.col("b").alias("a"), F.col("low").alias("b")))).alias("e"))
        links = moved.select("e.a", "e.b").where(F.col("a") != F.col("b")).distinct().checkpoint()
        now = links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == seen:
            break
        seen = now
    roots = links.select(F.col("b").alias("id")).distinct().withColumn("component", F.col("id"))
    return links.select(F.col("a").alias("id"), F.col("b").alias("component")).unionByName(roots)
