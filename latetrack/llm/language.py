"""Language identification with interpolated Kneser-Ney character models.

One character 4-gram model per language is estimated from a bounded sample of labelled documents.
An n-gram of four 16-bit units packs into one 64-bit key, so each order is a sorted key array with
one row of log probabilities over all languages, and scoring is a binary search per character. The
language with the lowest cross-entropy per character wins; a document whose best cross-entropy is
far above what the calibration documents show is rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from latetrack.llm.tables import held_fold
from latetrack.llm.words import chunks

ORDER = 4
UNKNOWN = "und"
# Languages are learned from about this many documents each; more change the models little.
SAMPLE_DOCS = 2000
CALIBRATION_DOCS = 500
REJECT_QUANTILE = 0.999
REJECT_MARGIN = 1.0
# Bits per character that a text may lie higher for every root of its length: short texts vary more.
SHORT_TEXT_SLACK = 12.0
ALPHABET = 1 << 16
FOLDS = 5


def _unit_tables() -> tuple[np.ndarray, np.ndarray]:
    """Lower-case form of every 16-bit unit (non-letters become a blank), and whether it is a letter."""
    fold, letter = np.full(ALPHABET, 32, np.uint64), np.zeros(ALPHABET, bool)
    for code in range(ALPHABET):
        char = chr(code)
        if char.isalpha():
            low = char.lower()
            fold[code] = ord(low) if len(low) == 1 and ord(low) < ALPHABET else code
            letter[code] = True
    return fold, letter


_FOLD, _LETTER = _unit_tables()
# Characters beyond 16 bits take two units; those above the letters of any script are none.
_WIDE_LETTER = np.array([chr(code).isalpha() for code in range(ALPHABET, 0x34000)])


def _grams(raw: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Packed 4-grams that end in a letter or just after one, their document, and letters per document."""
    units = np.frombuffer(raw.tobytes().decode("utf-8", "replace").encode("utf-16-le", "surrogatepass"), np.uint16)
    width = ((raw & 0xC0) != 0x80).astype(np.int64) + (raw >= 0xF0)
    place = np.concatenate([[0], np.cumsum(width)])[at]
    folded, letter = _FOLD[units], _LETTER[units]
    high = np.flatnonzero((units >= 0xD800) & (units < 0xDC00))
    code = (units[high].astype(np.int64) - 0xD800) * 1024 + units[high + 1] - 0xDC00
    high = high[_WIDE_LETTER[np.minimum(code, len(_WIDE_LETTER) - 1)] & (code < len(_WIDE_LETTER))]
    for unit in (high, high + 1):
        letter[unit], folded[unit] = True, units[unit]
    doc = np.repeat(np.arange(len(at) - 1), np.diff(place))
    key = folded.copy()
    for back in range(1, ORDER):
        before = np.full(len(units), 32, np.uint64)
        before[back:] = folded[:-back]
        for k in range(back):  # a document's first characters follow blanks, not the document before
            edge = place[:-1] + k
            before[edge[edge < place[1:]]] = 32
        key |= before << np.uint64(16 * back)
    counts = letter.copy()
    counts[1:] |= letter[:-1] & (doc[1:] == doc[:-1])
    return key[counts], doc[counts], np.bincount(doc[letter], minlength=len(at) - 1)


@dataclass
class LanguageModel:
    """Sorted n-gram keys per order with a log2 probability per language, and calibration values."""

    languages: list[str]
    keys: list[np.ndarray]
    logp: list[np.ndarray]
    contexts: list[np.ndarray]
    backoff: list[np.ndarray]
    floor: float
    sharpness: float = 4.0
    reject_above: float = np.inf

    def cross_entropy(self, raw: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Bits per character of every document under every language, and letters per document."""
        keys, doc, letters = _grams(raw, at)
        n = np.bincount(doc, minlength=len(at) - 1)
        out = np.zeros((len(at) - 1, len(self.languages)))
        if not len(keys):
            return out, letters
        found, hit = _find(self.keys[-1], keys)
        missed = np.flatnonzero(~hit)
        rest = self._shorter(keys[missed])
        some = n > 0
        first = (np.cumsum(n) - n)[some]
        for k in range(len(self.languages)):
            logp = self.logp[-1][k][found]
            logp[missed] = rest[k]
            out[some, k] = -np.add.reduceat(logp, first)
        return out / np.maximum(n, 1)[:, None], letters

    def _shorter(self, keys: np.ndarray) -> np.ndarray:
        """Log probabilities of n-grams that no language has at full length, by shorter contexts."""
        out = np.zeros((len(self.languages), len(keys)))
        left = np.arange(len(keys))
        for level in range(ORDER, 0, -1):
            want = keys[left] & _mask(level)
            found, hit = _find(self.keys[level - 1], want)
            out[:, left[hit]] += self.logp[level - 1][:, found[hit]]
            left, want = left[~hit], want[~hit]
            if level > 1:
                found, hit = _find(self.contexts[level - 1], want >> np.uint64(16))
                out[:, left[hit]] += self.backoff[level - 1][:, found[hit]]
        out[:, left] += self.floor
        return out

    def decide(self, raw: np.ndarray, at: np.ndarray) -> tuple[list[str], np.ndarray, np.ndarray]:
        """Language, confidence in 0..1 and rejection of every document of a chunk."""
        bits, letters = self.cross_entropy(raw, at)
        if not self.languages:
            return [UNKNOWN] * len(letters), np.zeros(len(letters)), np.ones(len(letters), bool)
        best = bits.argmin(1)
        low = bits[np.arange(len(bits)), best]
        score = 1 / np.exp(-self.sharpness * (bits - low[:, None])).sum(1)
        none = letters == 0
        names = [UNKNOWN if n else self.languages[b] for b, n in zip(best, none, strict=True)]
        return names, np.where(none, 0.0, score), none | (low - SHORT_TEXT_SLACK / np.sqrt(np.maximum(letters, 1)) > self.reject_above)


def _mask(level: int) -> np.uint64:
    return np.uint64((1 << (16 * level)) - 1)


def _find(keys: np.ndarray, want: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    if not len(keys):
        return np.zeros(len(want), np.int64), np.zeros(len(want), bool)
    at = np.minimum(np.searchsorted(keys, want), len(keys) - 1)
    return at, keys[at] == want


def estimate(counts: dict[str, tuple[np.ndarray, np.ndarray]]) -> LanguageModel:
    """Interpolated Kneser-Ney models from each language's 4-gram keys and counts."""
    languages = sorted(counts)
    per_order: list[dict[str, tuple[np.ndarray, np.ndarray]]] = [{} for _ in range(ORDER)]
    for lang, (keys, n) in counts.items():
        order = np.argsort(keys)
        per_order[-1][lang] = keys[order], n[order].astype(float)
        for level in range(ORDER - 1, 0, -1):  # lower orders count distinct left neighbours
            longer = per_order[level][lang][0]
            per_order[level - 1][lang] = tuple(np.unique(longer & _mask(level), return_counts=True))
    floor = -np.log2(ALPHABET)
    out = LanguageModel(languages, [], [], [], [], floor)
    for level in range(1, ORDER + 1):
        tables = per_order[level - 1]
        keys = np.unique(np.concatenate([tables[x][0] for x in languages] or [np.zeros(0, np.uint64)]))
        contexts = np.unique(keys >> np.uint64(16)) if level > 1 else np.zeros(1, np.uint64)
        logp = np.zeros((len(languages), len(keys)))
        backoff = np.zeros((len(languages), len(contexts)))
        for k, lang in enumerate(languages):
            own, n = tables[lang]
            once, twice = (n == 1).sum(), (n == 2).sum()
            discount = once / (once + 2 * twice) if once and twice else 0.5
            place = np.searchsorted(contexts, own >> np.uint64(16)) if level > 1 else np.zeros(len(own), np.int64)
            total = np.bincount(place, n, len(contexts))
            kinds = np.bincount(place, minlength=len(contexts))
            share = np.where(total > 0, discount * kinds / np.maximum(total, 1), 1.0)
            backoff[k] = np.log2(share)
            mine, seen = _find(own, keys)
            above = np.where(seen, (n[mine] if len(n) else 0.0) - discount, 0.0) if len(own) else np.zeros(len(keys))
            where = np.searchsorted(contexts, keys >> np.uint64(16)) if level > 1 else np.zeros(len(keys), np.int64)
            if level > 1:
                lower = out.logp[-1][k, _find(out.keys[-1], keys & _mask(level - 1))[0]]
            else:
                lower = np.full(len(keys), floor)
            logp[k] = np.log2(above / np.maximum(total[where], 1) + share[where] * 2.0 ** lower)
        out.keys.append(keys)
        out.logp.append(logp)
        out.contexts.append(contexts)
        out.backoff.append(backoff)
        if level == 1 and len(languages):
            out.floor = float(floor + backoff.mean())
    return out


def _count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """4-gram counts per language of the documents of one task."""
    for batch in batches:
        for lang in sorted(set(batch.column(1).to_pylist())):
            part = batch.filter(pc.equal(batch.column(1), lang))
            for _, _, raw, at in chunks(part):
                keys, n = np.unique(_grams(raw, at)[0], return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(keys), pa.string()), pa.array(keys.view(np.int64)), pa.array(n.astype(np.int64))],
                    ["lang", "gram", "n"])


def train(docs: DataFrame, learn: Column | None = None, sample_docs: int = SAMPLE_DOCS,
          calibration_docs: int = CALIBRATION_DOCS) -> LanguageModel:
    """Learn one model per non-null ``lang`` from the documents where ``learn`` holds.

    About ``sample_docs`` documents per language, chosen by a hash of id and text, feed the n-gram
    counts, which are summed on the cluster; about ``calibration_docs`` others per language set the
    rejection threshold and the sharpness of the confidence.
    """
    usable = F.col("lang").isNotNull() & F.col("text").isNotNull()
    known = docs.where(usable & learn if learn is not None else usable).select("text", "lang", F.col("doc_id").alias("_id"))
    sizes = {r["lang"]: r["n"] for r in known.groupBy("lang").agg(F.count(F.lit(1)).alias("n")).collect()}
    if not sizes:
        return estimate({})
    place = F.pmod(F.xxhash64("_id", "text"), F.lit(1 << 30)) / (1 << 30)
    # One entry per language, so the literal map stays small.
    rows = F.create_map(*[F.lit(x) for k, v in sizes.items() for x in (k, float(v))])[F.col("lang")]
    rank = place * rows
    calibrate = F.least(F.lit(float(calibration_docs)), rows * 0.2)
    picked = known.withColumn("_use", F.when(rank < calibrate, 1).when(rank < calibrate + sample_docs, 0)).where("_use is not null")
    counts = (picked.where("_use = 0").select("text", "lang").mapInArrow(_count_grams, "lang string, gram long, n long")
              .groupBy("lang", "gram").agg(F.sum("n").alias("n")).toPandas())
    model = estimate({k: (g["gram"].to_numpy().view(np.uint64), g["n"].to_numpy()) for k, g in counts.groupby("lang")})
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end, raw, at in chunks(batch):
                bits, letters = shared.value.cross_entropy(raw, at)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(1).slice(start, end - start).cast(pa.string()), pa.array(letters),
                     pa.array(bits.tolist(), pa.list_(pa.float64()))], ["lang", "letters", "bits"])

    seen = (picked.where("_use = 1").select("text", "lang")
            .mapInArrow(measure, "lang string, letters long, bits array<double>").where("letters >= 20").collect())
    seen = [r for r in seen if r["lang"] in model.languages]
    if seen:
        bits = np.array([r["bits"] for r in seen])
        truth = np.array([model.languages.index(r["lang"]) for r in seen])
        low = bits.min(1)
        model.reject_above = float(np.quantile(low, REJECT_QUANTILE) + REJECT_MARGIN)
        gap = bits[np.arange(len(bits)), truth] - low

        def loss(s: float) -> float:
            return float(np.mean(s * gap + np.log(np.exp(-s * (bits - low[:, None])).sum(1))))

        model.sharpness = min((0.5, 1.0, 2.0, 4.0, 8.0, 16.0), key=loss)
    return model


def predict(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Language of every document: doc_id, lang_pred, score and rejected.

    Null texts and texts without letters are ``und`` with score 0 and rejected. Rows keep their
    number: repeated rows get equal results. Other columns are neither read nor returned.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end, raw, at in chunks(batch):
                names, score, out = shared.value.decide(raw, at)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(start, end - start), pa.array(names, pa.string()), pa.array(score), pa.array(out)],
                    ["doc_id", "lang_pred", "score", "rejected"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, lang_pred string, score double, rejected boolean")


def keep_identified(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Drop the rejected documents; every column of the others is returned as it came."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end, raw, at in chunks(batch):
                yield batch.slice(start, end - start).filter(pa.array(~shared.value.decide(raw, at)[2]))

    return docs.mapInArrow(run, docs.schema)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict every document's language with models that never saw the held-out fifth."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text", "lang")
    held = held_fold(F.col("doc_id"), FOLDS) == 0
    model = train(docs, ~held)
    return predict(docs, model).select("doc_id", (held_fold(F.col("doc_id"), FOLDS) == 0).alias("held_out"),
                                       "lang_pred", "score", "rejected")
