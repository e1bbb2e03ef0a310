"""Mix document sources to target weights by capped water-filling.

Every source gets a share of the mix in proportion to its weight, but is repeated at most
``max_epochs`` times: sources above that are clamped and their excess goes to the others by weight
until none is above. A source's documents are then taken whole as often as its target allows, and a
seeded part of them once more.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from latetrack.llm.tables import numbered, staged, word_count

WEIGHTS = (3, 1, 2)
VOLUME = 1.5
MAX_EPOCHS = 2.0
SEED = 17
# The part of a source that is taken once more is cut in one of 2**12 slices of the hash range.
SLICE_BITS = 12


def seeded_place(seed: int) -> Column:
    """Place of a document in the seeded order of its source, 0 .. 2**63 - 1."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col("doc_id"), F.crc32(F.col("text").cast("binary"))), 1)


def measure(docs: DataFrame, seed: int = SEED) -> DataFrame:
    """Id, source, words and seeded place of every document, written once for the passes to come."""
    return staged(docs.select("doc_id", "source", word_count(F.col("text")).alias("size"),
                              seeded_place(seed).alias("place")), "mix-sizes")


def water_level(sources: DataFrame, volume: float, max_epochs: float) -> float:
    """Words per unit of weight at which the clamped shares add up to ``volume`` of all words.

    Each round clamps the sources whose share exceeds their cap and spreads the rest over the
    others; two sums per round reach the driver. All sources clamped gives infinity.
    """
    total = volume * (sources.agg(F.sum("source_size")).first()[0] or 0)
    level = 0.0
    while True:
        clamped = F.col("source_size") * max_epochs <= F.col("weight") * F.lit(level)
        full, open_weight = sources.agg(F.sum(F.when(clamped, F.col("source_size"))),
                                        F.sum(F.when(~clamped, F.col("weight")))).first()
        if not open_weight:
            return math.inf
        higher = (total - max_epochs * (full or 0)) / open_weight
        if higher <= level:
            return level
        level = higher


def mixing_plan(measured: DataFrame, weights: Sequence[int] = WEIGHTS, volume: float = VOLUME,
                max_epochs: float = MAX_EPOCHS) -> DataFrame:
    """One row per source: size, target, whole copies of each document and the cut for one more.

    Sources in code-point order, null last, weigh ``weights`` in turn. A document gets one more copy
    if its place in the source's seeded order is at most ``last_extra``; the cut lies where the words
    come nearest to the target. Null texts have no words; an empty table gives an empty plan.
    """
    slim = measured.select("source", "size", "place")
    slices = staged(slim.groupBy("source", F.shiftright("place", 63 - SLICE_BITS).alias("slice"))
                    .agg(F.sum("size").alias("words")), "mix-slices")
    ranked, _ = numbered(slices.groupBy("source").agg(F.sum("words").alias("source_size")),
                         [F.col("source").asc_nulls_last()], "mix-sources", "rank")
    turn = F.element_at(F.array(*[F.lit(int(w)) for w in weights]), (F.col("rank") % len(weights) + 1).cast("int"))
    sources = ranked.select("source", "source_size", turn.alias("weight"))
    level = water_level(sources, volume, max_epochs)
    target = F.least(F.col("source_size") * F.lit(float(max_epochs)), F.col("weight") * F.lit(level))
    target = F.when(F.col("source_size") > 0, target).otherwise(0.0)
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    sources = (sources.withColumn("target", target).withColumn("copies", whole.cast("long"))
               .withColumn("extra", F.col("target") - F.col("copies") * F.col("source_size")))
    sources = staged(sources, "mix-targets")

    # At most 2**12 sums per source tell the slice in which the extra words run out.
    run = Window.partitionBy("source").orderBy("slice")
    before = F.sum("words").over(run) - F.col("words")
    cut = (slices.withColumn("before", before)
           .join(sources.select(F.col("source").alias("_s"), "extra"), F.col("source").eqNullSafe(F.col("_s")))
           .where((F.col("before") <= F.col("extra")) & (F.col("before") + F.col("words") > F.col("extra")))
           .select("_s", "slice", (F.col("extra") - F.col("before")).alias("rest")))
    inside = slim.withColumn("_slice", F.shiftright("place", 63 - SLICE_BITS)).join(
        cut, F.col("source").eqNullSafe(F.col("_s")) & (F.col("_slice") == F.col("slice")))
    so_far = F.sum("size").over(Window.partitionBy("source").orderBy("place"))
    last = (inside.withColumn("fits", so_far - F.col("size") / 2 <= F.col("rest")).groupBy("_s")
            .agg(F.coalesce(F.max(F.when(F.col("fits"), F.col("place"))),
                            F.shiftleft(F.min("slice"), 63 - SLICE_BITS) - 1).alias("last_extra")))
    everything = F.when(F.col("extra") > 0, F.lit((1 << 63) - 1)).otherwise(-1)
    return staged(sources.join(last, F.col("source").eqNullSafe(F.col("_s")), "left")
                  .select("source", "source_size", "target", "copies",
                          F.coalesce("last_extra", everything).alias("last_extra")), "mix-plan")


def with_copies(docs: DataFrame, plan: DataFrame, place: Column) -> DataFrame:
    """Add ``_plan``, the row of the document's source, and ``_copies``, how often it is taken."""
    own = plan.select(F.struct("source_size", "target", "copies", "last_extra").alias("_plan"), F.col("source").alias("_from"))
    copies = F.col("_plan.copies") + F.when(place <= F.col("_plan.last_extra"), 1).otherwise(0)
    return docs.join(own, docs["source"].eqNullSafe(own["_from"])).drop("_from").withColumn("_copies", copies)


def repeat_documents(docs: DataFrame, plan: DataFrame, seed: int = SEED) -> DataFrame:
    """The mix itself: every document as often as the plan takes it, with its own columns only.

    Rows that repeat id and text share their place in the seeded order and are taken alike.
    """
    mixed = with_copies(docs, plan, seeded_place(seed)).where("_copies > 0")
    return mixed.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies").cast("int")))).select(*docs.columns)


def mixed_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mix all documents at one and a half times their volume: words taken of each document."""
    sizes = measure(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    return with_copies(sizes, mixing_plan(sizes), F.col("place")).select(
        "doc_id", "size", "_plan.source_size", "_plan.target", (F.col("size") * F.col("_copies")).alias("taken"),
        "source", F.col("_copies").alias("copies"))
