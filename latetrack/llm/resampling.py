"""Select documents that look like a trusted target by importance resampling.

Words and word pairs are hashed into a fixed number of buckets. One bag-of-buckets model is counted
over all documents and one over trusted ones; the log ratio of the two, summed over a document,
is its importance weight. Gumbel noise added to the weights makes the top k a sample without
replacement in proportion to them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from latetrack.llm.tables import numbered, staged
from latetrack.llm.words import BASE, chunks, hash_words, mix

BUCKETS = 1 << 16
# The target model is counted over at most this many trusted documents.
TARGET_DOCS = 20_000
KEEP_SHARE = 0.85
SEED = 23


def _buckets(raw: np.ndarray, at: np.ndarray, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all words and word pairs of a chunk, and the document of each."""
    words = hash_words(raw, at)
    doc = np.repeat(np.arange(len(at) - 1), np.diff(words.first))
    pair = mix(words.hashes[:-1] * BASE + words.hashes[1:])
    inside = doc[:-1] == doc[1:]
    grams = np.concatenate([words.hashes, pair[inside]])
    return (grams >> np.uint64(32)) % np.uint64(buckets), np.concatenate([doc, doc[:-1][inside]])


def log_ratios(docs: DataFrame, trusted: DataFrame, buckets: int = BUCKETS) -> np.ndarray:
    """Log ratio of every bucket's share in trusted documents to its share in all documents.

    ``trusted`` has one column ``doc_id`` of at most ``TARGET_DOCS`` ids.
    """
    # Bounded by TARGET_DOCS, so the ids fit every executor.
    marked = docs.select("doc_id", "text").join(F.broadcast(trusted.select(F.col("doc_id").alias("_t"))), F.col("doc_id") == F.col("_t"), "left")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((2, buckets), np.int64)
        for batch in batches:
            good = np.asarray(batch.column(1).to_numpy(zero_copy_only=False), bool)
            for start, end, raw, at in chunks(batch):
                bucket, doc = _buckets(raw, at, buckets)
                total[0] += np.bincount(bucket.astype(np.int64), minlength=buckets)
                total[1] += np.bincount(bucket[good[start:end][doc]].astype(np.int64), minlength=buckets)
        used = np.flatnonzero(total[0])
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[0][used]), pa.array(total[1][used])], ["bucket", "raw", "target"])

    counts = (marked.select("text", F.col("_t").isNotNull().alias("good")).mapInArrow(count, "bucket long, raw long, target long")
              .groupBy("bucket").agg(F.sum("raw"), F.sum("target")).collect())
    table = np.zeros((2, buckets))
    for bucket, raw, target in counts:  # add-one smoothing over the buckets in use
        table[:, bucket] = raw + 1, target + 1
    share = table / np.maximum(table.sum(1, keepdims=True), 1)
    return np.log(np.where(share[0] > 0, share[1], 1) / np.where(share[0] > 0, share[0], 1))


def resample(docs: DataFrame, trusted: DataFrame, keep_share: float = KEEP_SHARE, buckets: int = BUCKETS,
             seed: int = SEED) -> DataFrame:
    """Importance weight of every document and whether it is in the sample.

    Returns doc_id, log_weight (null and empty texts: 0), n_grams, gumbel_key and kept; the kept rows
    are the ``keep_share`` of all rows with the highest keys. Rows that repeat a doc_id get the same
    noise. Without trusted documents all weights follow the smoothing alone.
    """
    shared = docs.sparkSession.sparkContext.broadcast(log_ratios(docs, trusted, buckets))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end, raw, at in chunks(batch):
                bucket, doc = _buckets(raw, at, buckets)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(start, end - start), pa.array(np.bincount(doc, shared.value[bucket], end - start)),
                     pa.array(np.bincount(doc, minlength=end - start))], ["doc_id", "log_weight", "n_grams"])

    weights = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(weigh, "doc_id long, log_weight double, n_grams long")
    uniform = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id"), 11) + 0.5) / float(1 << 53)
    keyed = weights.withColumn("gumbel_key", F.col("log_weight") - F.log(-F.log(uniform)))
    ranked, rows = numbered(keyed, [F.col("gumbel_key").desc(), F.col("doc_id")], "resampled", "_rank")
    return ranked.withColumn("kept", F.col("_rank") < round(rows * keep_share)).drop("_rank")


def resampled_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sample all documents towards those labelled good and not toxic."""
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet").where("quality = 1 and toxic = 0")
    trusted = staged(labels.select("doc_id").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(TARGET_DOCS), "trusted-ids")
    return resample(spark.read.parquet(f"{tables_dir}/documents.parquet"), trusted)
