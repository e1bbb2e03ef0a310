"""Find benchmark passages in training texts with spaced seeds.

A seed is a fixed mask over consecutive words: the words at its marked positions are hashed, the
others ignored, so a passage with single words replaced still shares hashes with the benchmark item.
Places where a document and an item share a hash are lined up word by word and count as a leak only
if most words around the hit agree.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from latetrack.llm.tables import staged

WINDOW = 13
AGREEMENT = 0.8
# Word offsets that each mask looks at, with the item lengths it serves (longer items count as WINDOW).
# For each length, its masks together hit every window in which AGREEMENT of the words agree.
MASKS = {
    (0, 1, 3, 6, 7): {13},
    (0, 1, 2, 3): {4, 5, 6, 8, 9, 10, 12},
    (0, 1, 2, 4): {5, 10, 11},
    (0, 1, 3, 4): {5, 6, 7},
    (0, 2, 3, 4): {5},
    (0, 1, 2): {3},
    (0, 1): {2},
    (0,): {1},
}
NO_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def _words(text: Column) -> Column:
    """Lower-case words between ASCII punctuation and white space; the first or last may be empty."""
    return F.split(F.lower(text), NO_WORD)


def _combine(left: Column, right: Column, skip: int, turn: int) -> Column:
    """Hashes of ``left`` combined with those ``skip`` places on in ``right``; null past the end."""
    ahead = F.slice(right, skip + 1, F.size(right))
    return F.zip_with(left, ahead, lambda a, b: F.shiftleft(a, turn).bitwiseXOR(b))


def _window(text: Column) -> Column:
    """Words that are compared at once: the whole item, if it is short."""
    return F.least(F.size(F.array_remove(_words(text), "")), F.lit(WINDOW))


def _seeds(hashes: Column, mask: tuple[int, ...]) -> Column:
    """Hash of the words that a mask sees from every position; null where one is missing."""
    out = hashes
    for turn, skip in enumerate(mask[1:], 1):
        out = _combine(out, hashes, skip, turn)
    return out


def _seed_rows(texts: DataFrame, key: str, at: str, masks: list[tuple[int, ...]]) -> DataFrame:
    """One row per mask and position: the text's id, the position, the mask's number and its hash."""
    hashed = texts.select(key, F.transform(_words(F.col("text")), lambda w: F.when(w != "", F.xxhash64(w))).alias("h"))
    seeds = F.concat(*[_seeds(F.col("h"), m) for m in masks])
    # The outer form keeps Spark from repeating the hashing in a filter for empty arrays.
    rows = hashed.select(key, F.size("h").alias("n"), seeds.alias("seeds")).select(
        key, "n", F.posexplode_outer("seeds").alias("p", "seed"))
    mask = F.expr("p div greatest(n, 1)")
    return rows.select(key, (F.col("p") % F.greatest("n", F.lit(1))).alias(at), mask.alias("mask"),
                       F.col("seed").bitwiseXOR(mask).alias("seed"))


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Benchmark items found in documents: doc_id, item_id, start, matched, item_words.

    A leak needs a run of ``WINDOW`` words (the whole item, if shorter) of which ``AGREEMENT`` agree
    with the item at one alignment; ``start`` is the word of the document where the item would begin
    (negative if only its end is there), ``matched`` counts the agreeing words. Null and empty texts
    match nothing; rows without an id are skipped; repeated rows give one result. Only ids and texts
    are read.
    """
    docs = docs.select("doc_id", "text").where("doc_id is not null and text is not null")
    items = benchmark.select("item_id", "text").where("item_id is not null and text is not null")
    # Masks for short items are applied to the documents only if there are such items.
    sizes = {r[0] for r in items.select(_window(F.col("text"))).distinct().collect()}
    masks = [m for m, served in MASKS.items() if served & sizes] or list(MASKS)[:1]
    item_seeds = reduce(DataFrame.unionByName, [
        _seed_rows(items.where(_window(F.col("text")).isin(*MASKS[m])), "item_id", "q", masks).where(F.col("mask") == k)
        for k, m in enumerate(masks)]).drop("mask")
    hits = (_seed_rows(docs, "doc_id", "p", masks).join(item_seeds, "seed")
            .select("doc_id", "item_id", (F.col("p") - F.col("q")).alias("start")).distinct())
    # The written table has a known size: Spark broadcasts it if small, and else shuffles the texts.
    hits = staged(hits, "leak-hits")
    size, start = F.size("i"), F.col("start")
    lined = (docs.join(hits, "doc_id").join(items.withColumnRenamed("text", "item"), "item_id")
             .select("doc_id", "item_id", "start", _words(F.col("text")).alias("d"), _words(F.col("item")).alias("i"))
             .select("doc_id", "item_id", "start", F.size(F.array_remove("i", "")).alias("item_words"),
                     F.slice("d", F.greatest(start, F.lit(0)) + 1, size).alias("d"),
                     F.slice("i", F.greatest(-start, F.lit(0)) + 1, size).alias("i")))
    # Only stretches as long as an item are left; written out, they are compared once.
    lined = staged(lined, "leak-stretches")
    same = F.zip_with("d", "i", lambda a, b: F.when((a == b) & (a != ""), 1).otherwise(0))
    lined = lined.select("doc_id", "item_id", "start", "item_words", same.alias("same"),
                         F.least("item_words", F.lit(WINDOW)).alias("w"))

    def total(part: Column) -> Column:
        return F.aggregate(part, F.lit(0), lambda a, b: a + b)

    dense = F.exists(F.sequence(F.lit(1), F.greatest(F.size("same") - F.col("w") + 1, F.lit(1))),
                     lambda s: total(F.slice("same", s, F.col("w"))) >= F.col("w") * AGREEMENT)
    return lined.where(dense).select("doc_id", "item_id", "start", total(F.col("same")).alias("matched"),
                                     "item_words").distinct()


def drop_leaked(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents without any benchmark passage, all their columns unchanged."""
    leaked = staged(find_leaks(docs, benchmark).select(F.col("doc_id").alias("_leaked")).distinct(), "leaked-ids")
    return docs.join(leaked, docs["doc_id"] == leaked["_leaked"], "left_anti")


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every benchmark passage in the documents, with its place and the words that agree."""
    return find_leaks(spark.read.parquet(f"{tables_dir}/documents.parquet"),
                      spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
