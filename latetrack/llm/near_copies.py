"""Join documents whose sets of five-word runs are similar (Jaccard 0.8 or more).

MinHash signatures are cut into bands; texts that share a band's bucket are candidates. Equal texts are
joined first and enter once. The texts of a bucket are compared in blocks on their full sets of runs. A
block returns one row per text, with its number of links and the smallest text it is linked with, so
links are counted in full and never written out as pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from latetrack.llm.tables import components, staged
from latetrack.llm.words import BASE, chunks, hash_words, mix, powers, shingles

RUN_WORDS = 5
SIMILARITY = 0.8
RECALL = 0.9999
MAX_HASHES = 128
BLOCK_RUNS = 1 << 20  # word runs of one side of a comparison, about 8 MB of hashes
_BAND_MASK = 127  # low bits of a bucket, which number its band
_SECOND_BASE = np.uint64(0xC2B2AE3D27D4EB4F)


def banding(similarity: float = SIMILARITY, recall: float = RECALL, max_hashes: int = MAX_HASHES) -> tuple[int, int]:
    """Bands and rows per band that find a pair of the given similarity with the given recall.

    Of all choices within ``max_hashes`` the one with the most rows, which lets the fewest unlike
    pairs through: a pair of similarity s shares a band with chance ``1 - (1 - s**rows)**bands``.
    """
    best = None
    for rows in range(1, max_hashes + 1):
        bands = 1 if similarity >= 1 else math.ceil(math.log(1 - recall) / math.log(1 - similarity ** rows))
        if bands * rows > max_hashes:
            break
        best = bands, rows
    if best is None:
        raise ValueError("max_hashes is too small for this similarity and recall")
    return best


def _signatures(bands: int, rows: int, run_words: int):
    turns = np.random.default_rng(5).integers(0, 1 << 32, bands * rows, dtype=np.uint64).astype(np.uint32) | np.uint32(1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end, raw, at in chunks(batch):
                runs = shingles(hash_words(raw, at), run_words)
                n = np.diff(runs.first)
                some = np.flatnonzero(n)
                if not len(some):
                    continue
                first, n = runs.first[some], n[some]
                place = np.arange(len(runs.hashes)) - np.repeat(first, n)
                keys = [np.add.reduceat(runs.hashes * powers(b, int(n.max()))[place], first) for b in (BASE, _SECOND_BASE)]
                short = (runs.hashes >> np.uint64(32)).astype(np.uint32)
                low = np.empty((len(some), bands * rows), np.uint32)
                for k, turn in enumerate(turns):
                    low[:, k] = np.minimum.reduceat(short * turn, first)
                band = np.zeros((len(some), bands), np.uint64) + np.arange(1, bands + 1, dtype=np.uint64)
                for k in range(rows):
                    band = band * BASE + low[:, k::rows]
                buckets = mix(band) & ~np.uint64(_BAND_MASK) | np.arange(bands, dtype=np.uint64)
                offsets = np.arange(len(some) + 1, dtype=np.int32) * bands
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(start, end - start).take(pa.array(some)), *[pa.array(mix(k).view(np.int64)) for k in keys],
                     pa.array(n), pa.ListArray.from_arrays(pa.array(offsets), pa.array(buckets.view(np.int64).ravel()))],
                    ["doc_id", "key1", "key2", "size", "bands"])

    return run


def _run_sets(run_words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end, raw, at in chunks(batch):
                runs = shingles(hash_words(raw, at), run_words)
                sets = [np.unique(runs.hashes[a:b]) for a, b in zip(runs.first[:-1], runs.first[1:], strict=True)]
                offsets = np.concatenate([[0], np.cumsum([len(s) for s in sets])]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(start, end - start),
                     pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(sets).view(np.int64)))], ["id", "runs"])

    return run


def _cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows of each cell, from batches sorted by cell."""
    held, last = [], None
    for batch in batches:
        if not batch.num_rows:
            continue
        cell = batch.column("cell").to_numpy()
        cuts = [0, *(np.flatnonzero(np.diff(cell)) + 1).tolist(), len(cell)]
        for start, end in zip(cuts[:-1], cuts[1:], strict=True):
            if held and cell[start] != last:
                yield pa.Table.from_batches(held)
                held = []
            last = cell[start]
            held.append(batch.slice(start, end - start))
    if held:
        yield pa.Table.from_batches(held)


class _Side:
    """Texts on one side of a comparison: ids, number of copies, sets of runs, bucket of every band."""

    def __init__(self, rows: pa.Table, bands: int, absent: int):
        runs, buckets = (rows[c].combine_chunks() for c in ("runs", "buckets"))
        self.ids, self.copies = rows["id"].to_numpy(), rows["copies"].to_numpy()
        self.runs, self.size = runs.flatten().to_numpy(), runs.value_lengths().to_numpy().astype(np.int64)
        self.first = np.concatenate([[0], np.cumsum(self.size)])
        values = buckets.flatten().to_numpy()
        self.buckets = np.full((len(self.ids), bands), absent, np.int64)
        self.buckets[np.repeat(np.arange(len(self.ids)), buckets.value_lengths().to_numpy()), values & _BAND_MASK] = values


def _cell_links(similarity: float, bands: int):
    """Links of every text within its cell, as (id, links, root); texts without links give no row.

    Texts that share several buckets meet in several cells; their link counts in the first of them.
    ``root`` is the smallest id that links reach within the cell.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for cell in _cells(batches):
            bucket, alone = cell["bucket"][0].as_py(), cell["alone"][0].as_py()
            second = cell["second"].combine_chunks()
            left = _Side(cell.filter(pc.invert(second)), bands, -1)
            right = _Side(cell if alone else cell.filter(second), bands, -2)
            order = np.argsort(right.runs)
            keys, owner = right.runs[order], np.repeat(np.arange(len(right.ids)), right.size)[order]
            low = np.searchsorted(keys, left.runs)
            hits = np.searchsorted(keys, left.runs, "right") - low
            ids, shift = (left.ids, 0) if alone else (np.concatenate([left.ids, right.ids]), len(left.ids))
            links, root = np.zeros(len(ids), np.int64), ids.copy()
            for i in range(len(left.ids)):
                mine = slice(left.first[i], left.first[i + 1])
                n = hits[mine]
                at = np.repeat(low[mine] - np.cumsum(n) + n, n) + np.arange(n.sum())
                shared = np.bincount(owner[at], minlength=len(right.ids))
                near = np.flatnonzero(shared / (left.size[i] + right.size - shared) >= similarity)
                common = (left.buckets[i] == right.buckets[near]).argmax(1)
                near = near[left.buckets[i][common] == bucket]
                if alone:
                    near = near[near != i]
                else:
                    links[shift + near] += left.copies[i]
                links[i] += right.copies[near].sum()
                joined = np.unique(root[np.append(near + shift, i)])
                if len(joined) > 1:
                    root[np.isin(root, joined)] = joined[0]
            some = links > 0
            yield pa.RecordBatch.from_arrays([pa.array(x[some]) for x in (ids, links, root)], ["id", "links", "root"])

    return run


def near_copy_classes(docs: DataFrame, similarity: float = SIMILARITY, run_words: int = RUN_WORDS,
                      recall: float = RECALL) -> DataFrame:
    """Class of near copies of every document: doc_id, class_id, n_links, kept.

    ``class_id`` is the smallest doc_id reachable by links; ``kept`` marks that document. ``n_links``
    counts the other documents whose similarity to this one reaches the threshold, equal texts among
    them. A text of fewer than ``run_words`` words is one run. Null, empty and blank texts link with
    nothing. Rows that repeat a doc_id count as one document; rows with a null doc_id are left out.
    Only doc_id and text are read.
    """
    texts = docs.select(F.col("doc_id").cast("long"), "text").where("doc_id is not null")
    bands, rows = banding(similarity, recall)
    signed = staged(texts.mapInArrow(_signatures(bands, rows, run_words),
                                     "doc_id long, key1 long, key2 long, size long, bands array<long>"), "near-signatures")
    copies = staged(signed.groupBy("key1", "key2").agg(F.min("doc_id").alias("id"), F.count_distinct("doc_id").alias("copies")),
                    "near-texts")
    entries = staged(signed.join(copies, ["key1", "key2"]).where("doc_id = id")
                     .select("id", "copies", "size", F.explode("bands").alias("bucket")).dropDuplicates(["id", "bucket"]), "near-buckets")
    shared = entries.groupBy("bucket").agg(
        F.count(F.lit(1)).alias("n"), F.sum("size").alias("runs"),
        F.bit_xor(F.xxhash64("id")).alias("x"), F.bit_xor(F.xxhash64("id", F.lit(1))).alias("y")).where("n > 1")
    # Close texts share many buckets: of those that hold the same texts one is enough.
    shared = (shared.groupBy("n", "x", "y").agg(F.min("bucket").alias("bucket"), F.max("runs").alias("runs"))
              .select("bucket", F.ceil(F.col("runs") / BLOCK_RUNS).alias("blocks")))
    members = staged(entries.join(shared, "bucket"), "near-candidates")

    wanted = staged(members.groupBy("id").agg(F.first("copies").alias("copies"), F.collect_list("bucket").alias("buckets")), "near-ids")
    sets = staged(texts.join(wanted, texts["doc_id"] == wanted["id"], "left_semi").dropDuplicates(["doc_id"])
                  .mapInArrow(_run_sets(run_words), "id long, runs array<long>").join(wanted, "id"), "near-runs")
    block = F.pmod(F.xxhash64("id"), "blocks")
    cells = (members.select("id", "bucket", block.alias("block"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
             .select("id", "bucket", F.expr("block = other").alias("alone"), F.expr("block > other").alias("second"),
                     F.xxhash64("bucket", F.least("block", "other"), F.greatest("block", "other")).alias("cell")))
    linked = staged(cells.join(sets, "id").repartition("cell").sortWithinPartitions("cell")
                    .mapInArrow(_cell_links(similarity, bands), "id long, links long, root long"), "near-links")

    classes = components(linked.select(F.col("id").alias("a"), F.col("root").alias("b")))
    others = linked.groupBy("id").agg(F.sum("links").alias("others"))
    result = staged(copies.join(others, "id", "left").join(classes, "id", "left").select(
        "key1", "key2", F.coalesce("component", "id").alias("class_id"),
        (F.col("copies") - 1 + F.coalesce("others", F.lit(0))).alias("n_links")), "near-result")
    found = signed.join(result, ["key1", "key2"]).groupBy("doc_id").agg(F.min(F.struct("class_id", "n_links")).alias("found"))
    return (texts.select("doc_id").distinct().join(found, "doc_id", "left")
            .select("doc_id", F.coalesce("found.class_id", "doc_id").alias("class_id"), F.coalesce("found.n_links", F.lit(0)).alias("n_links"))
            .withColumn("kept", F.col("doc_id") == F.col("class_id")))


def drop_near_copies(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """One document of every class of near copies, all columns unchanged; rows without id stay.

    Of rows that repeat a doc_id, one with the smallest text stays.
    """
    gone = staged(near_copy_classes(docs, similarity).where("not kept").select(F.col("doc_id").alias("_gone")), "near-dropped")
    left = docs.join(gone, docs["doc_id"] == gone["_gone"], "left_anti")
    repeated = staged(docs.where("doc_id is not null").groupBy(F.col("doc_id").alias("_again")).agg(F.count(F.lit(1)).alias("n"))
                      .where("n > 1").select("_again"), "near-repeated")
    if repeated.isEmpty():
        return left
    again = left["doc_id"] == repeated["_again"]
    one = (left.join(repeated, again, "left_semi").groupBy("doc_id")
           .agg(F.min_by(F.struct(*docs.columns), F.coalesce("text", F.lit(""))).alias("_row")).select("_row.*"))
    return left.join(repeated, again, "left_anti").unionByName(one)


def document_near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Classes of near copies over all documents."""
    return near_copy_classes(spark.read.parquet(f"{tables_dir}/documents.parquet"))
