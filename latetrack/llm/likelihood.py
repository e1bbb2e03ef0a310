"""Score whole documents with a recurrent word model learned from the corpus.

Every word of the training documents is counted. The most frequent words form the vocabulary of a
gated recurrent model; any other word is predicted as "other" and then by its share among the other
words. The same counts give an add-one unigram score for comparison.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from latetrack.llm import gated_model
from latetrack.llm.gated_model import Parameters
from latetrack.llm.tables import held_fold, staged
from latetrack.llm.words import chunks, hash_words

FOLDS, HELD_FOLD = 7, 2
# Counts of at most this many frequent words travel to every executor; others are joined.
FREQUENT_WORDS = 1 << 18
MODEL_WORDS = 2_048
END, OTHER = 0, gated_model.ALONE
# The rounds divide all training documents among them; each splits its own over shards and averages.
ROUNDS = 2
SHARD_TOKENS = 1 << 20
# So many parameter sets are averaged together, and at most so many reach the driver.
SETS_TOGETHER = 16
FLUSH_WORDS = 1 << 22


class Vocabulary(NamedTuple):
    """Frequent words by hash with their counts and model ids, and totals over all training tokens."""

    hashes: np.ndarray
    counts: np.ndarray
    ids: np.ndarray
    ends: int
    tokens: int
    distinct: int
    model_counts: np.ndarray
    other_total: float

    def look_up(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Model id, count and whether the word is frequent, for every hash."""
        if not len(self.hashes):
            return np.full(len(hashes), OTHER), np.zeros(len(hashes), np.int64), np.zeros(len(hashes), bool)
        at = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        hit = self.hashes[at] == hashes
        return np.where(hit, self.ids[at], OTHER), np.where(hit, self.counts[at], 0), hit


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held: list[np.ndarray] = []

    def flush() -> pa.RecordBatch:
        words, n = np.unique(np.concatenate(held), return_counts=True)
        held.clear()
        return pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(n)], ["word", "n"])

    for batch in batches:
        for _, _, raw, at in chunks(batch):
            held.append(hash_words(raw, at).hashes)
            if sum(map(len, held)) > FLUSH_WORDS:
                yield flush()
    if held:
        yield flush()


def count_words(docs: DataFrame) -> DataFrame:
    """How often each word (as a 64-bit hash) occurs in all texts, written as a table."""
    return staged(docs.select("text").mapInArrow(_count_words, "word long, n long")
                  .groupBy("word").agg(F.sum("n").alias("n")), "word-counts")


def build_vocabulary(counts: DataFrame, documents: int) -> Vocabulary:
    """Pick the frequent words by a count limit found from a histogram of the counts."""
    scale = F.floor(F.log2(F.col("n").cast("double")) * 32)
    levels = counts.groupBy(scale.alias("level")).agg(F.count(F.lit(1)), F.sum("n")).orderBy(F.desc("level")).collect()
    limit, room = float("inf"), FREQUENT_WORDS
    for level, words, _ in levels:
        room -= words
        if room < 0:
            break
        limit = level
    distinct, tokens = sum(r[1] for r in levels), sum(r[2] for r in levels)
    frequent = counts.where(scale >= limit).toPandas()
    hashes, n = frequent["word"].to_numpy(np.int64).view(np.uint64), frequent["n"].to_numpy(np.int64)
    ids = np.full(len(n), OTHER)
    best = np.lexsort((hashes, -n))[:MODEL_WORDS - 2]
    ids[best] = np.arange(2, len(best) + 2)
    rest = tokens - int(n[best].sum())
    order = np.argsort(hashes)
    return Vocabulary(hashes[order], n[order], ids[order], documents, tokens + documents, distinct + (documents > 0),
                      np.concatenate([[documents + 1, rest + 1], n[best] + 1]), float(rest + distinct - len(best) + 1))


def _model_ids(words: Vocabulary, raw: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, ...]:
    """Ids of a chunk with an end after every document, where documents begin, and the words' look-up."""
    hashed = hash_words(raw, at)
    ids, count, frequent = words.look_up(hashed.hashes)
    return np.insert(ids, hashed.first[1:], END), hashed.first + np.arange(len(at)), hashed, ids, count, frequent


def _training_ids(batches: Iterator[pa.RecordBatch], words: Vocabulary) -> Iterator[np.ndarray]:
    """Ids of all documents in long runs; texts are hashed in small chunks, which take far more memory."""
    held: list[np.ndarray] = []
    for batch in batches:
        for _, _, raw, at in chunks(batch):
            held.append(_model_ids(words, raw, at)[0].astype(np.int32))
            if sum(map(len, held)) > FLUSH_WORDS:
                yield np.concatenate(held)
                held.clear()
    if held:
        yield np.concatenate(held)


def _as_row(seen: int, p: Parameters) -> pa.RecordBatch:
    """One parameter set and the tokens it has seen; single precision, as the model has it, halves what is shuffled."""
    return pa.RecordBatch.from_arrays([pa.array([seen]), *[pa.array([p[k].astype(np.float32).tobytes()], pa.binary()) for k in sorted(p)]],
                                      ["seen", *sorted(p)])


def _mean(rows: list[dict]) -> tuple[int, Parameters]:
    """The mean of parameter sets by the tokens they have seen, flat and in double precision, and all those tokens."""
    seen = sum(r["seen"] for r in rows)
    return seen, {k: sum(np.frombuffer(r[k], np.float32).astype(np.float64) * r["seen"] for r in rows) / seen
                  for k in rows[0] if k != "seen"}


def _average(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Make one parameter set of those of one task."""
    rows = [row for batch in batches for row in batch.to_pylist()]
    if rows:
        yield _as_row(*_mean(rows))


def train_model(docs: DataFrame, words: Vocabulary, rounds: int = ROUNDS) -> Parameters:
    """Train once on every document, in parallel shards whose weights are averaged after each round.

    The number of shards grows with the tokens. A task reads its documents batch by batch, and
    parameter sets are averaged on the cluster until a few are left for the driver.
    """
    shards = max(1, -(-words.tokens // (rounds * SHARD_TOKENS)))
    p = gated_model.initial_parameters(words.model_counts)
    shared_words = docs.sparkSession.sparkContext.broadcast(words)
    turn_of = F.pmod(F.xxhash64("doc_id", F.lit(11)), F.lit(rounds))
    for turn in range(rounds):
        start = docs.sparkSession.sparkContext.broadcast(p)

        def run(batches: Iterator[pa.RecordBatch], start=start) -> Iterator[pa.RecordBatch]:
            own, seen = start.value, 0
            for ids in _training_ids(batches, shared_words.value):
                own = gated_model.train(own, ids, END)
                seen += len(ids)
            if seen:
                yield _as_row(seen, own)

        picked = docs.where(turn_of == turn).select("doc_id", "text")
        fields = ", ".join(f"{k} binary" for k in sorted(p))
        schema = f"seen long, {fields}"
        sums = (picked.repartition(shards, F.xxhash64("doc_id", "text")).select("text").mapInArrow(run, schema)
                .coalesce(shards).mapInArrow(_average, schema))
        left = shards
        while left > SETS_TOGETHER:
            left = -(-left // SETS_TOGETHER)
            sums = sums.repartition(left).sortWithinPartitions("seen", "recur").mapInArrow(_average, schema)
        found = sums.collect()
        if found:
            found.sort(key=lambda r: (r["seen"], r["recur"]))  # one order, one rounding
            _, means = _mean([r.asDict() for r in found])
            p = {k: means[k].reshape(v.shape).astype(np.float32) for k, v in p.items()}
    return p


def score_texts(docs: DataFrame, counts: DataFrame, words: Vocabulary, model: Parameters) -> DataFrame:
    """doc_id, n_tokens, n_known, base_score and score (log10) of every whole text.

    Null and empty texts are one end token. Every row is scored by itself, repeated rows alike. Words
    that are not among the frequent ones get their counts by a join.
    """
    shared = docs.sparkSession.sparkContext.broadcast((words, model))
    scale, other_scale = np.log10(words.tokens + words.distinct + 1), np.log10(words.other_total)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, model = shared.value
        held: list[tuple[np.ndarray, np.ndarray, pa.RecordBatch]] = []

        def flush() -> Iterator[pa.RecordBatch]:
            """Run the model over all held documents at once; only their word ids are kept until then."""
            lengths = np.concatenate([n for _, n, _ in held])
            first = np.concatenate([[0], np.cumsum(lengths)])
            gained = gated_model.score_documents(model, np.concatenate([ids for ids, _, _ in held]), first, END) / np.log(10)
            at = 0
            for _, _, rows in held:
                score = gained[at:at + rows.num_rows] + rows["score"].to_numpy()
                at += rows.num_rows
                yield rows.set_column(rows.schema.get_field_index("score"), "score", pa.array(score))
            held.clear()

        for batch in batches:
            for start, end, raw, at in chunks(batch):
                ids, first, hashed, own, count, frequent = _model_ids(words, raw, at)
                rows = end - start
                doc = np.repeat(np.arange(rows), np.diff(hashed.first))
                seen = np.log10(count + 1.0)
                other = own == OTHER
                tokens = np.diff(first)
                base = np.bincount(doc, seen, rows) + np.log10(words.ends + 1.0) - tokens * scale
                rare = np.concatenate([[0], np.cumsum(~frequent)])[hashed.first].astype(np.int32)
                held.append((ids.astype(np.int32), tokens, pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(start, rows), pa.array(tokens), pa.array(np.bincount(doc[frequent], minlength=rows) + (words.ends > 0)),
                     pa.array(base), pa.array(np.bincount(doc[other], seen[other] - other_scale, rows)),
                     pa.ListArray.from_arrays(pa.array(rare), pa.array(hashed.hashes[~frequent].view(np.int64)))],
                    ["doc_id", "n_tokens", "n_known", "base_score", "score", "rare"])))
                if sum(len(ids) for ids, _, _ in held) > FLUSH_WORDS:
                    yield from flush()
        if held:
            yield from flush()

    scored = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, n_tokens long, n_known long, base_score double, score double, rare array<long>")
    # The row number is fixed once written, so rows that share an id stay apart.
    scored = staged(scored.withColumn("row", F.monotonically_increasing_id()), "frequent-scores")
    rest = (scored.select("row", F.explode("rare").alias("word")).join(counts, "word").groupBy("row")
            .agg(F.count(F.lit(1)).alias("more"), F.sum(F.log10(F.col("n") + 1.0)).alias("gain")))
    gain = F.coalesce("gain", F.lit(0.0))
    return scored.join(rest, "row", "left").select(
        "doc_id", "n_tokens", (F.col("n_known") + F.coalesce("more", F.lit(0))).alias("n_known"),
        (F.col("base_score") + gain).alias("base_score"), (F.col("score") + gain).alias("score"))


def score_corpus(docs: DataFrame, learn: Column) -> DataFrame:
    """Score all documents with counts and a model learned from those where ``learn`` holds."""
    own = docs.where(learn)
    counts = count_words(own)
    words = build_vocabulary(counts, own.count())
    scores = score_texts(docs, counts, words, train_model(own, words))
    return scores.withColumn("train_tokens", F.lit(words.tokens).cast("long"))


def document_likelihoods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log probability of every document; one of seven folds is held out of all learning."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    held = held_fold(F.col("doc_id"), FOLDS) == HELD_FOLD
    return score_corpus(docs, ~held).select(
        "doc_id", (held_fold(F.col("doc_id"), FOLDS) == HELD_FOLD).alias("held_out"), "n_tokens", "n_known", "train_tokens",
        "base_score", "score")
