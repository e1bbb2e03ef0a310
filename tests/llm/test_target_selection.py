"""Importance weights and ranks against plain Python; all texts are made up for the test."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

from latetrack.llm import target_selection

WORDS = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def runs(text, sizes):
    words = WORDS.findall((text or "").translate(LOWER))
    return [" ".join(words[i:i + n]) for n in sizes for i in range(len(words) - n + 1)], len(words)


def expected(docs, target, sizes, buckets, min_words, percent, seed):
    bucket = lambda run: zlib.crc32(run.encode()) % buckets
    s = Counter(bucket(r) for _, text in docs for r in runs(text, sizes)[0])
    t = Counter(bucket(r) for text in target for r in runs(text, sizes)[0])
    share = (s.total() + buckets) / (t.total() + buckets)
    rows = []
    for doc_id, text in docs:
        found, words = runs(text, sizes)
        gains = [math.floor(1000 * math.log((t[b] + 1) / (s[b] + 1) * share)) for b in map(bucket, found)]
        h = int(hashlib.sha256(f"{seed}:{doc_id}".encode()).hexdigest()[:8], 16)
        weight = sum(gains) // len(gains) if gains else 0
        rows.append([doc_id, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2 ** 32))), None, words])
    eligible = sorted((r for r in rows if r[5] >= min_words), key=lambda r: (-r[3], r[0]))
    for place, row in enumerate(eligible[:math.floor(percent * len(eligible) / 100)], 1):
        row[4] = place
    return sorted((r[:5] for r in rows), key=str)


def test_weights_and_ranks_match_plain_python(spark, documents):
    rng = random.Random(11)
    speech = ["Sun", "sea-side", "tree", "Été", "naïve", "x1", "ЖЩ", "buy!", "now", "cash"]
    docs = [(i, " ".join(rng.choices(speech[i % 3 * 3:][:5], k=rng.randrange(1, 60)))) for i in range(150)]
    docs += [(900, None), (901, ""), (902, " ,;\n"), (903, "cash " * 60_000), (904, docs[3][1]), (904, docs[3][1])]
    target = ["the sun, the sea; the TREE", None, "", "sun sea side"]
    texts = spark.createDataFrame([(i, t) for i, t in enumerate(target)], "item_id long, text string")
    for sizes, percent in (((1,), 10), ((1, 2, 3), 35)):
        out = target_selection.draw_like_target(documents(docs), texts, min(sizes), max(sizes), buckets=500, min_words=20, percent=percent)
        assert sorted((list(r) for r in out.collect()), key=str) == expected(docs, target, sizes, 500, 20, percent, 2024)


def test_empty_tables(spark, documents):
    none = documents([])
    assert target_selection.draw_like_target(none, none).count() == 0
    assert target_selection.draw_like_target(documents([(1, "a b"), (None, "a")]), none).count() == 2
