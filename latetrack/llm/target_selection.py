"""Draw documents that read like a target set of texts, by importance resampling over n-grams.

A text is brought to lower case with single spaces between its words. One overlapped regular
expression scan then yields every run of n words as a span, which is hashed into a bucket as it is.
Buckets that are more common in the target than in the documents raise a document's weight. Noise
with a Gumbel distribution is added, so that the highest scores are a weighted draw without replacement.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from latetrack.llm.tables import numbered, staged

MIN_N, MAX_N = 1, 1
BUCKETS = 10_000
MIN_WORDS = 20
DRAWN_PERCENT = 10
SEED = 2024

# Digits, letters and everything beyond ASCII make words; all other characters separate them.
SEPARATORS = regex.compile(rb"[\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def _run_pattern(n: int) -> regex.Pattern:
    """Matches ``n`` whole words in a row; the look-arounds keep it from starting or ending inside a word."""
    return regex.compile(rb"(?<![^ ])[^ ]++(?: [^ ]++){%d}(?![^ ])" % (n - 1))


def _features(min_n: int, max_n: int, buckets: int) -> Callable[[bytes], tuple[np.ndarray, int]]:
    """A function from a text in UTF-8 to the buckets of its word runs and its number of words."""
    patterns = [_run_pattern(n) for n in range(min_n, max_n + 1)]
    checksum = zlib.crc32

    def find(text: bytes) -> tuple[np.ndarray, int]:
        flat = SEPARATORS.sub(b" ", text.lower()).strip(b" ")  # bytes.lower() changes A-Z only
        words = flat.count(b" ") + 1 if flat else 0
        sums = np.fromiter((checksum(m[0]) for p in patterns for m in p.finditer(flat, overlapped=True)), np.int64)
        return sums % buckets, words

    return find


def _texts(batch: pa.RecordBatch, column: int) -> Iterator[bytes]:
    """The texts of a batch one by one; null is empty."""
    return (t.as_py() or b"" for t in batch.column(column).cast(pa.binary()))


def bucket_counts(texts: DataFrame, min_n: int, max_n: int, buckets: int) -> np.ndarray:
    """How often each bucket occurs in all texts; the driver receives one row per bucket."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        find, total = _features(min_n, max_n, buckets), np.zeros(buckets, np.int64)
        for batch in batches:
            for text in _texts(batch, 0):
                total += np.bincount(find(text)[0], minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    rows = texts.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n")).collect()
    out = np.zeros(buckets, np.int64)
    for bucket, n in rows:
        out[bucket] = n
    return out


def bucket_gains(documents: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Log ratio of each bucket's smoothed share in the target to that in the documents, in thousandths."""
    s_all, t_all, buckets = int(documents.sum()), int(target.sum()), len(documents)
    return np.array([math.floor(1000 * math.log((t + 1) * (s_all + buckets) / ((s + 1) * (t_all + buckets))))
                     for s, t in zip(documents.tolist(), target.tolist(), strict=True)], np.int64)


def _noise(doc_id: Column, seed: int) -> Column:
    """Gumbel noise in thousandths from a hash of the id; rows with the same id share it."""
    head = F.substring(F.sha2(F.concat_ws(":", F.lit(str(seed)), doc_id.cast("string")), 256), 1, 8)
    uniform = (F.conv(head, 16, 10).cast("double") + 0.5) / 4294967296.0
    return F.floor(-1000 * F.log(-F.log(uniform)))


def draw_like_target(docs: DataFrame, target: DataFrame, min_n: int = MIN_N, max_n: int = MAX_N, buckets: int = BUCKETS,
                     min_words: int = MIN_WORDS, percent: float = DRAWN_PERCENT, seed: int = SEED) -> DataFrame:
    """Score every document against the texts of ``target`` and rank those drawn.

    Returns doc_id, n_features (word runs), weight (mean gain of the runs, rounded down; 0 without any),
    score (weight plus noise) and rank. Of the documents with ``min_words`` words or more, the highest
    ``percent`` per cent by score get the ranks 1, 2, 3 and on, equal scores by id; others have none.
    Null texts are empty. Every row is a document of its own, also one that repeats another; other
    columns are ignored. An empty target leaves the rarer words of the documents ahead.
    """
    gains = bucket_gains(bucket_counts(docs, min_n, max_n, buckets), bucket_counts(target, min_n, max_n, buckets))
    shared = docs.sparkSession.sparkContext.broadcast(gains)  # one number per bucket

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        find, gain = _features(min_n, max_n, buckets), shared.value
        for batch in batches:
            found = [(len(own), int(gain[own].sum()) // max(len(own), 1), words) for own, words in map(find, _texts(batch, 1))]
            columns = np.array(found, np.int64).reshape(-1, 3).T
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, columns)], ["doc_id", "n_features", "weight", "words"])

    # Written out, the weights are computed once: a sort reads its input twice.
    weights = staged(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        weigh, "doc_id long, n_features long, weight long, words long"), "target-weights")
    scored = weights.select("doc_id", "n_features", "weight", (F.col("weight") + _noise(F.col("doc_id"), seed)).alias("score"),
                            (F.col("words") >= min_words).alias("eligible"))
    placed, _ = numbered(scored, [F.desc("eligible"), F.desc("score"), F.asc("doc_id")], "target-scores", "place")
    drawn = math.floor(percent * placed.where("eligible").count() / 100)
    return placed.select("doc_id", "n_features", "weight", "score", F.when(F.col("place") < drawn, F.col("place") + 1).alias("rank"))


def documents_like_benchmark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Draw a tenth of all longer documents towards the language of the benchmark texts."""
    return draw_like_target(spark.read.parquet(f"{tables_dir}/documents.parquet"), spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
