"""Cut passages out of texts that occur more than once in the corpus, to the byte.

A byte goes if it lies in a string of ``length`` bytes that also starts somewhere else. Every such
string is filed under one anchor, the lowest-hashed short piece inside it, so equal strings meet under
the same anchor. Most anchors are settled by counting. The others are cut into blocks of a few starts
and filed again, under the bytes that all strings of a block share, so that even a passage found in a
third of all documents leaves only groups that differ in a few bytes at the edges. Groups that still
hold many kinds are filed by single starts, where equal strings are counted, so no group grows with the
corpus. In the others suffixes are sorted: polynomial prefix hashes and a binary search give the common
extension of two suffixes, which makes each comparison of the mergesort logarithmic in the length;
matches are then checked byte by byte.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from latetrack.llm.tables import staged
from latetrack.llm.words import BASE, INVERSE_BASE, buffers, chunks, mix, powers

LENGTH = 400
# Bytes of text hashed together to find anchors; this takes about a hundred times their memory.
ANCHOR_BYTES = 1 << 16
# Bytes of text whose suffixes one task sorts together.
SORT_BYTES = 1 << 20
# Groups with more kinds of surroundings are never sorted but counted start by start.
SORT_KINDS = 1 << 10
_PLACE = np.uint64((1 << 31) - 1)
RUN = "row long, first long, last long, place long, anchor long, around long"


class Prefixes:
    """Hashes of any stretch of a byte string from running polynomial sums."""

    def __init__(self, raw: np.ndarray):
        self.raw = raw
        self.total = np.zeros(len(raw) + 1, np.uint64)
        np.cumsum((raw.astype(np.uint64) + np.uint64(1)) * powers(BASE, len(raw)), out=self.total[1:])
        self.unit = powers(INVERSE_BASE, len(raw) + 1)

    def hash(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return (self.total[end] - self.total[start]) * self.unit[start]

    def common(self, a: np.ndarray, b: np.ndarray, most: np.ndarray) -> np.ndarray:
        """Length of the common extension of the suffixes at ``a`` and ``b``, up to ``most`` bytes."""
        low, high = np.zeros(len(a), np.int64), most.astype(np.int64)
        while (open_ := low < high).any():
            mid = np.where(open_, (low + high + 1) // 2, low)
            same = self.hash(a, a + mid) == self.hash(b, b + mid)
            low, high = np.where(same, mid, low), np.where(same, high, mid - 1)
        return low


def _anchors(raw: np.ndarray, at: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Runs of string starts under one anchor: document, first and last start, anchor place, hashes."""
    piece = max(1, length * 9 // 25)
    span = length - piece + 1
    if len(raw) < length:
        return tuple(np.zeros(0, np.int64) for _ in range(4)) + tuple(np.zeros(0, np.uint64) for _ in range(2))
    text = Prefixes(raw)
    places = np.arange(len(raw) - piece + 1)
    hashes = mix(text.hash(places, places + piece))
    low = (hashes & ~_PLACE) | places.astype(np.uint64)  # ties go to the leftmost place
    keys, size = low, 1
    while size * 2 <= span:
        low, size = np.minimum(low[:-size], low[size:]), size * 2
    starts = len(keys) - span + 1
    low = np.minimum(low[:starts], low[span - size:span - size + starts])
    doc = np.repeat(np.arange(len(at) - 1), np.diff(at))[:starts]
    start = np.flatnonzero(np.arange(starts) + length <= at[doc + 1])
    if not len(start):
        return _anchors(raw[:0], at[:1], length)
    place = (low[start] & _PLACE).astype(np.int64)
    new = np.flatnonzero(np.r_[True, (np.diff(place) != 0) | (np.diff(start) != 1)])
    first, last, place = start[new], start[np.r_[new[1:] - 1, len(start) - 1]], place[new]
    shape = (place - first).astype(np.uint64) * np.uint64(1 << 20) + (last - first).astype(np.uint64)
    return doc[first], first, last, place, hashes[place], mix(text.hash(first, last + length) ^ mix(shape))


def _find_anchors(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end, raw, at in chunks(batch, max_bytes=ANCHOR_BYTES):
                doc, first, last, place, anchor, around = _anchors(raw, at, length)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(start, end - start).take(pa.array(doc)), *[pa.array(x - at[doc]) for x in (first, last, place)],
                     pa.array(anchor.view(np.int64)), pa.array(around.view(np.int64))], ["row", "first", "last", "place", "anchor", "around"])

    return run


def _wanted_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, pa.StructArray]]:
    """The bytes of each text and the runs to look at in it."""
    for batch in batches:
        for k in range(batch.num_rows):
            yield buffers(batch.column(0).slice(k, 1))[0], batch.column(1)[k].values


def _split_runs(length: int, width: int):
    """Cut runs into blocks of ``width`` starts, each filed under the bytes its strings share."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for raw, wanted in _wanted_runs(batches):
            text = Prefixes(raw)
            first, last, place, anchor = (wanted.field(c).to_numpy() for c in ("first", "last", "place", "anchor"))
            low = (first - place) // width
            count = (last - place) // width - low + 1
            of = np.repeat(np.arange(len(first)), count)
            block = low[of] + np.arange(len(of)) - np.repeat(np.cumsum(count) - count, count)
            begin = place[of] + block * width
            s, e = np.maximum(begin, first[of]), np.minimum(begin + width - 1, last[of])
            core = mix(text.hash(begin + width - 1, begin + length) ^ mix((anchor[of] + block).view(np.uint64)))
            around = mix(text.hash(s, e + length) ^ mix(((s - begin) * width + e - s).view(np.uint64)))
            yield pa.RecordBatch.from_arrays(
                [wanted.field("row").take(pa.array(of)), *[pa.array(x) for x in (s, e, begin + width - 1)],
                 pa.array(core.view(np.int64)), pa.array(around.view(np.int64))], ["row", "first", "last", "place", "anchor", "around"])

    return run


def _cut_surroundings(length: int):
    """The bytes around every wanted anchor of the texts."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for raw, wanted in _wanted_runs(batches):
            first, last, place = (wanted.field(c).to_numpy() for c in ("first", "last", "place"))
            whole = raw.tobytes()
            yield pa.RecordBatch.from_arrays(
                [wanted.field("row"), wanted.field("anchor"), wanted.field("first"), pa.array(place - first),
                 pa.array([whole[s:e + length] for s, e in zip(first.tolist(), last.tolist(), strict=True)], pa.binary())],
                ["row", "anchor", "first", "back", "bytes"])

    return run


def suffix_order(text: Prefixes, group: np.ndarray, at: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Order of suffixes ``at`` .. ``end`` within each group (groups must be ascending).

    Bottom-up mergesort: sorted runs double in length, and an item's place in the merged run is its
    own rank plus its rank in the neighbouring run, found for all items at once by binary search.
    """
    order = np.arange(len(at))
    begin = np.searchsorted(group, group, "left")
    size = np.searchsorted(group, group, "right") - begin

    def before(a: np.ndarray, b: np.ndarray, ties: np.ndarray) -> np.ndarray:
        """Whether suffix b comes before suffix a; equal ones do if ``ties``."""
        most = np.minimum(end[a] - at[a], end[b] - at[b])
        same = text.common(at[a], at[b], most)
        x, y = at[a] + same, at[b] + same
        a_done, b_done = x >= end[a], y >= end[b]
        last = len(text.raw) - 1
        less = text.raw[np.minimum(y, last)] < text.raw[np.minimum(x, last)]
        return np.where(a_done & b_done, ties, np.where(b_done, True, np.where(a_done, False, less)))

    run = 1
    while (live := np.flatnonzero(size > run)).size:
        own = live - begin[live]
        left = (own // run) % 2 == 0
        sibling = np.where(left, own // run + 1, own // run - 1) * run
        low = np.minimum(sibling, size[live])
        high = np.minimum(sibling + run, size[live])
        origin = low.copy()
        while (open_ := np.flatnonzero(low < high)).size:
            mid = (low[open_] + high[open_]) // 2
            less = before(order[live[open_]], order[begin[live[open_]] + mid], ~left[open_])
            low[open_] = np.where(less, mid + 1, low[open_])
            high[open_] = np.where(less, high[open_], mid)
        target = begin[live] + own // (2 * run) * (2 * run) + own % run + (low - origin)
        merged = order.copy()
        merged[target] = order[live]
        order, run = merged, run * 2
    return order


def repeated_starts(texts: list[bytes], group: np.ndarray, back: np.ndarray, length: int) -> list[tuple[int, int, int]]:
    """Runs of starts whose ``length`` bytes also occur in another text of the group.

    ``back`` is how far before its anchor each text begins; ``group`` is ascending. Where the longest
    match from a start ends never moves back as the start moves on, so a few sorted offsets per group
    bound the ends at all others. Returns (text, first start, last start).
    """
    sizes = np.array([len(t) for t in texts])
    base = np.cumsum(sizes) - sizes
    text = Prefixes(np.frombuffer(b"".join(texts), np.uint8))
    found: list[tuple[int, int, int]] = []
    # Open ranges of starts relative to the anchor, with bounds of where their matches end.
    who, x, y = np.arange(len(texts)), -back - 1, sizes - back - length + 1
    low, high = np.full(len(texts), -(1 << 40)), sizes - back
    begin = np.searchsorted(group, group, "left")
    stop = np.searchsorted(group, group, "right")
    while len(who):
        every, none = low - length >= y - 1, high - length < x + 1
        settled = every | none | (low == high) | (y - x < 2)
        upto = np.minimum(y - 1, np.where(every, y, low - length))
        hit = settled & ~none & (upto > x)
        found += zip(who[hit].tolist(), (x + 1 + back[who])[hit].tolist(), (upto + back[who])[hit].tolist(), strict=True)
        who, x, y, low, high = (v[~settled] for v in (who, x, y, low, high))
        if not len(who):
            break
        # Cut where the offset is divisible by the highest power of two: members cut at equal places.
        a, b = x + (1 << 20), y - 1 + (1 << 20)
        bits = np.int64(1) << np.floor(np.log2((a ^ b).astype(float))).astype(np.int64)
        cut = (b & -bits) - (1 << 20)
        asked, back_to = np.unique(np.stack([begin[who], cut], 1), axis=0, return_inverse=True)
        count = stop[asked[:, 0]] - asked[:, 0]
        ask = np.repeat(np.arange(len(asked)), count)
        member = np.arange(len(ask)) - np.repeat(np.cumsum(count) - count, count) + asked[ask, 0]
        start = asked[ask, 1] + back[member]
        inside = (start >= 0) & (start < sizes[member])
        ask, member, start = ask[inside], member[inside], start[inside]
        at, end = base[member] + start, base[member] + sizes[member]
        order = suffix_order(text, ask, at, end)
        p, q = order[:-1], order[1:]
        shared = np.where(ask[p] == ask[q], text.common(at[p], at[q], np.minimum(end[p] - at[p], end[q] - at[q])), 0)
        for k in np.flatnonzero(shared >= length).tolist():  # equal hashes may lie, bytes do not
            one, other = (text.raw[at[x[k]]:at[x[k]] + shared[k]] for x in (p, q))
            if not np.array_equal(one, other):
                shared[k] = np.argmax(one != other)
        longest = np.zeros(len(ask), np.int64)
        np.maximum.at(longest, p, shared)
        np.maximum.at(longest, q, shared)
        key = ask * np.int64(len(texts)) + member
        mine = longest[np.searchsorted(key, back_to.ravel() * np.int64(len(texts)) + who)] + cut
        here = mine - length >= cut
        found += zip(who[here].tolist(), (cut + back[who])[here].tolist(), (cut + back[who])[here].tolist(), strict=True)
        who, x, y, low, high = (np.concatenate(v) for v in (
            (who, who), (x, cut), (cut, y), (low, np.maximum(low, mine)), (np.minimum(high, mine), high)))
    return found


def _sort_groups(length: int):
    """Settle the anchors of one task; texts arrive sorted by anchor and are cut between anchors."""
    def settle(rows: pd.DataFrame) -> pa.RecordBatch:
        group = np.unique(rows["anchor"].to_numpy(), return_inverse=True)[1]
        found = repeated_starts(list(rows["bytes"]), group, rows["back"].to_numpy(), length)
        k, first, last = (np.array([f[i] for f in found], np.int64) for i in range(3))
        begin = rows["first"].to_numpy()[k]
        return pa.RecordBatch.from_arrays([pa.array(rows["row"].to_numpy()[k]), pa.array(begin + first), pa.array(begin + last + length)], ["row", "s", "e"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for start, end, raw, _ in chunks(batch, "bytes", SORT_BYTES):
                held.append(batch.slice(start, end - start).to_pandas())
                size += len(raw)
                if size > SORT_BYTES:
                    rows = pd.concat(held)
                    last = rows["anchor"] == rows["anchor"].iloc[-1]
                    if not last.all():
                        yield settle(rows[~last])
                    held, size = [rows[last]], int(rows[last]["bytes"].str.len().sum())
        if held:
            yield settle(pd.concat(held))

    return run


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge each text's spans and digest what is left."""
    for batch in batches:
        out = []
        for k in range(batch.num_rows):
            raw = buffers(batch.column(1).slice(k, 1))[0].tobytes()
            kept, at, spans = hashlib.sha256(), 0, []
            for s, e in sorted((x["s"], x["e"]) for x in batch.column(2)[k].as_py() or []):
                if spans and s <= spans[-1][1]:
                    spans[-1][1] = max(e, spans[-1][1])
                else:
                    spans.append([s, e])
            for s, e in spans:
                kept.update(raw[at:s])
                at = e
            kept.update(raw[at:])
            out.append((len(raw), sum(e - s for s, e in spans), len(spans), kept.hexdigest(), [x for s in spans for x in s]))
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), *[pa.array([o[i] for o in out], t) for i, t in enumerate((pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.list_(pa.int64())))]],
            ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "spans"])


def _settle_by_count(runs: DataFrame, length: int) -> tuple[DataFrame, DataFrame]:
    """Spans of runs that occur again as a whole, and one run of each kind that must be looked into.

    Most anchors occur once. They are counted by their hash alone, and only the runs of the others are
    carried on. Equal runs are counted before the shuffle; only anchors with runs of several kinds stay open.
    """
    common = runs.groupBy("anchor").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("anchor")
    runs = staged(runs.join(common, "anchor", "left_semi"), "repeat-candidates")
    kinds = staged(runs.groupBy("anchor", "around").agg(
        F.count(F.lit(1)).alias("n"), F.min(F.struct("row", "first", "last", "place")).alias("one")), "repeat-kinds")
    mixed = kinds.groupBy("anchor").agg(F.count(F.lit(1)).alias("kinds")).where("kinds > 1")
    copied = runs.join(kinds.where("n > 1").select("anchor", "around"), ["anchor", "around"], "left_semi")
    return (copied.select("row", F.col("first").alias("s"), (F.col("last") + length).alias("e")),
            kinds.join(mixed, "anchor").select("anchor", "kinds", "one.*"))


def _with_texts(texts: DataFrame, runs: DataFrame) -> DataFrame:
    """Texts that hold any of the runs, once each, with the list of their runs."""
    wanted = runs.groupBy("row").agg(F.collect_list(F.struct("row", "anchor", "first", "last", "place")).alias("wanted"))
    return texts.join(wanted, "row").dropDuplicates(["row"]).select("text", "wanted")


def settle_blocks(texts: DataFrame, runs: DataFrame, length: int) -> tuple[DataFrame, DataFrame]:
    """Spans of blocks and single starts that occur again, and the runs of small groups left to sort."""
    def count(runs: DataFrame, width: int) -> tuple[DataFrame, DataFrame]:
        blocks = _with_texts(texts, runs).mapInArrow(_split_runs(length, width), RUN)
        return _settle_by_count(staged(blocks, "repeat-blocks"), length)

    copied, unsettled = count(runs, max(1, length // 50))
    # Under a single start all strings are equal, so nothing stays open there.
    copied_starts, _ = count(unsettled.where(F.col("kinds") > SORT_KINDS), 1)
    return copied.unionByName(copied_starts), unsettled.where(F.col("kinds") <= SORT_KINDS)


def cut_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """What is left of every text: doc_id, n_bytes, n_removed, n_spans, kept_sha256, spans.

    Texts are judged as UTF-8 bytes and matches end at their borders; ``spans`` lists the removed runs
    as start, end, start, end. Null texts count as empty. Repeated rows are separate texts and so
    repeat each other. Only doc_id and text are read.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    texts = texts.withColumn("row", F.xxhash64("doc_id", "text"))
    runs = staged(texts.select("row", "text").mapInArrow(_find_anchors(length), RUN), "repeat-anchors")
    copied, unsettled = _settle_by_count(runs, length)
    copied_blocks, unsettled = settle_blocks(texts, unsettled, length)
    around = _with_texts(texts, unsettled).mapInArrow(
        _cut_surroundings(length), "row long, anchor long, first long, back long, bytes binary")
    sorted_out = around.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(_sort_groups(length), "row long, s long, e long")
    spans = copied.unionByName(copied_blocks).unionByName(sorted_out)
    spans = staged(spans.groupBy("row").agg(F.collect_set(F.struct("s", "e")).alias("spans")), "repeat-spans")
    return texts.join(spans, "row", "left").select("doc_id", "text", "spans").mapInArrow(
        _remove, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, spans array<long>")


def document_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents without the passages of 400 bytes or more that the corpus repeats."""
    return cut_repeats(spark.read.parquet(f"{tables_dir}/documents.parquet"))
