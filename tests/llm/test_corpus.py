"""Corpus operators against brute force on small rows; all texts are made up for the tests."""

import hashlib
import itertools
import math
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from latetrack.llm import (
    decontamination,
    language,
    likelihood,
    mixing,
    near_copies,
    personal_data,
    repeats,
    resampling,
    sharding,
)
from latetrack.llm.words import chunks, hash_words

ODD = [(901, None), (902, ""), (903, " \n\t "), (904, "one"), (904, "one")]


def prose(rng, n, vocabulary=3000):
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n))


def test_word_hashes_tell_words_apart_within_each_document():
    texts = ["The cat the", None, "", "cat", "  été THE\n"]
    batch = pa.RecordBatch.from_arrays([pa.array(texts)], ["text"])
    (_, _, raw, at), = chunks(batch)
    words = hash_words(raw, at)
    assert np.diff(words.first).tolist() == [3, 0, 0, 1, 2]
    h = words.hashes
    assert h[0] == h[2] == h[5] and h[1] == h[3] and len(set(h.tolist())) == 3


def test_near_copies_match_brute_force(documents):
    rng = random.Random(1)
    texts = [prose(rng, 80) for _ in range(30)]
    for base in range(6):
        for edits in (0, 1, 2, 6):
            words = texts[base].split()
            for _ in range(edits):
                words[rng.randrange(len(words))] = "changed"
            texts.append(" ".join(words))
    runs = [{tuple(t.split()[i:i + 5]) for i in range(76)} for t in texts]
    label = list(range(len(texts)))
    for _ in texts:
        label = [min(label[j] for j in range(len(texts)) if len(runs[i] & runs[j]) >= 0.8 * len(runs[i] | runs[j]))
                 for i in range(len(texts))]
    out = {r["doc_id"]: r for r in near_copies.near_copy_classes(documents(list(enumerate(texts)) + ODD)).collect()}
    links = [sum(len(a & b) >= 0.8 * len(a | b) for b in runs) - 1 for a in runs]
    assert [out[i]["class_id"] for i in range(len(texts))] == label
    assert [out[i]["n_links"] for i in range(len(texts))] == links
    assert all(out[i]["class_id"] == i for i in (901, 902, 903, 904))


def test_near_copies_are_the_same_in_blocks_of_any_size(documents, monkeypatch):
    rng = random.Random(9)
    base = prose(rng, 60).split()
    docs = documents([(i, " ".join("changed" if k == i % 50 else w for k, w in enumerate(base))) for i in range(80)])
    whole = sorted(near_copies.near_copy_classes(docs).collect())
    monkeypatch.setattr(near_copies, "BLOCK_RUNS", 500)
    assert sorted(near_copies.near_copy_classes(docs).collect()) == whole


def test_one_row_of_every_class_and_id_stays(documents):
    rng = random.Random(12)
    a, b, c = (prose(rng, 60) for _ in range(3))
    docs = documents([(1, a), (1, a), (2, a), (3, b), (4, c), (4, c), (4, c), (5, None), (5, None), (None, b), (None, b)])
    kept = sorted((r["doc_id"] or 0, r["text"]) for r in near_copies.drop_near_copies(docs).collect())
    assert kept == [(0, b), (0, b), (1, a), (3, b), (4, c), (5, None)]


def test_banding_reaches_its_recall():
    bands, rows = near_copies.banding(0.8, 0.999, 128)
    assert bands * rows <= 128 and 1 - (1 - 0.8 ** rows) ** bands >= 0.999


def test_leaks_are_found_in_spite_of_replaced_words(spark, documents):
    rng = random.Random(2)
    item = prose(rng, 40)
    changed = item.split()
    changed[9] = changed[25] = "other"
    docs = documents([(1, f"{prose(rng, 50)} {item.upper()}! {prose(rng, 9)}"), (2, " ".join(changed)),
                      (3, prose(rng, 200)), (4, item.rsplit(" ", 32)[0])] + ODD)
    bench = spark.createDataFrame([(7, item), (8, None), (9, "")], "item_id long, text string")
    found = {(r["doc_id"], r["item_id"]): r["matched"] for r in decontamination.find_leaks(docs, bench).collect()}
    assert found == {(1, 7): 40, (2, 7): 38}
    assert decontamination.drop_leaked(docs, bench).count() == docs.count() - 2


def test_leaks_are_found_wherever_words_are_replaced(spark, documents):
    pairs, items, want = [], [], set()
    for n in range(1, 14):
        words = [f"i{n}x{k}" for k in range(n)]
        items.append((n, " ".join(words) + "."))
        for replaced in range(n + 1):
            for gone in itertools.combinations(range(n), replaced) if replaced <= 3 else []:
                copy = " ".join("other" if k in gone else w for k, w in enumerate(words))
                if n - replaced >= 0.8 * n:
                    want.add((len(pairs), n))
                if n - replaced >= 0.8 * n - 1:  # and some that agree too little
                    pairs.append((len(pairs), f"some words, {copy} and more."))
    found = decontamination.find_leaks(documents(pairs), spark.createDataFrame(items, "item_id long, text string"))
    assert {(r["doc_id"], r["item_id"]) for r in found.collect()} == want


def test_mix_follows_the_targets(spark):
    rng = random.Random(3)
    rows = [(i, prose(rng, rng.randrange(1, 40)), s) for i, s in enumerate(["a"] * 300 + ["b"] * 60 + [None] * 40)]
    docs = spark.createDataFrame(rows + [(900, None, "c")], "doc_id long, text string, source string")
    sizes = mixing.measure(docs)
    plan = {r["source"]: r for r in mixing.mixing_plan(sizes).collect()}
    size = {s: sum(len(t.split()) for _, t, x in rows if x == s) for s in ("a", "b", None)}
    total, weight = 1.5 * sum(size.values()), {"a": 3, "b": 1, None: 3}
    target, open_ = {}, set(size)
    while open_:
        share = (total - sum(target.values())) / sum(weight[s] for s in open_)
        over = {s for s in open_ if share * weight[s] >= 2 * size[s]}
        target |= {s: 2 * size[s] for s in over} if over else {s: share * weight[s] for s in open_}
        open_ -= over or open_
    mixed = mixing.repeat_documents(docs, mixing.mixing_plan(sizes)).collect()
    for s, want in target.items():
        assert plan[s]["target"] == pytest.approx(want)
        assert abs(sum(len(r["text"].split()) for r in mixed if r["source"] == s) - want) <= 40
    assert plan["c"]["target"] == 0


def test_hilbert_curve_visits_neighbours_and_shards_are_even(documents):
    table = sharding.curve_table(3, 3)
    cells = [(c >> 6, c >> 3 & 7, c & 7) for c in np.argsort(table)]
    assert sorted(table) == list(range(512))
    assert all(sum(abs(a - b) for a, b in zip(p, q, strict=True)) == 1 for p, q in zip(cells, cells[1:], strict=False))
    out = sharding.shard_documents(documents([(i, "x" * (i % 9)) for i in range(50)] + ODD)).collect()
    slots = [sorted(r["slot"] for r in out if r["shard"] == k) for k in range(8)]
    assert all(s == list(range(len(s))) for s in slots) and {len(s) for s in slots} <= {6, 7}
    assert sharding.shard_documents(documents([])).count() == 0


def test_language_models_tell_languages_apart_and_reject_noise(spark, documents):
    rng = random.Random(4)
    speech = {"aa": ["kalo", "mira", "tona", "sel"], "bb": ["schru", "pfint", "gewort", "zum"]}
    docs = spark.createDataFrame([(i, " ".join(rng.choices(speech[x], k=40)), x) for i in range(300) for x in speech],
                                 "doc_id long, text string, lang string")
    model = language.train(docs, sample_docs=100, calibration_docs=50)
    asked = documents([(1, "mira tona kalo sel mira"), (2, "gewort zum schru pfint"), (3, "12 34"), *ODD[:3],
                       (5, "ЖЩЮЯ" * 50)])
    out = {r["doc_id"]: r for r in language.predict(asked, model).collect()}
    assert (out[1]["lang_pred"], out[2]["lang_pred"]) == ("aa", "bb")
    assert all(out[i]["lang_pred"] == "und" for i in (3, 901, 902, 903)) and out[5]["rejected"]
    assert sorted(r["doc_id"] for r in language.keep_identified(asked, model).collect()) == [1, 2]


def test_only_letters_count_as_letters(spark, documents):
    docs = spark.createDataFrame([(i, "mira tona kalo sel", "aa") for i in range(40)], "doc_id long, text string, lang string")
    asked = documents([(1, "\U0001F600\U0001F680" * 5), (2, "\U0001F600 mira \U00010400\U00010401"), (3, "\U00020000\U00020001"), (4, "\uFFFD 7")])
    out = {r["doc_id"]: r["lang_pred"] for r in language.predict(asked, language.train(docs)).collect()}
    assert out == {1: "und", 2: "aa", 3: "aa", 4: "und"}


def test_kneser_ney_probabilities_match_the_formula():
    text = b"abab abba cab"
    keys, n = np.unique(language._grams(np.frombuffer(text, np.uint8), np.array([0, len(text)]))[0], return_counts=True)
    model = language.estimate({"aa": (keys, n)})
    grams = {tuple(int(k) >> 16 * i & 0xFFFF for i in (3, 2, 1, 0)): c for k, c in zip(keys, n, strict=True)}

    def probability(gram):
        """Interpolated Kneser-Ney: longest order by counts, shorter ones by distinct left neighbours."""
        if not gram:
            return 1 / 65536
        table = grams if len(gram) == 4 else {}
        if not table:
            for longer in {g[3 - len(gram):] for g in grams}:
                table[longer[1:]] = table.get(longer[1:], 0) + 1
        once, twice = (sum(c == k for c in table.values()) for k in (1, 2))
        discount = once / (once + 2 * twice) if once and twice else 0.5
        same = {g: c for g, c in table.items() if g[:-1] == gram[:-1]}
        total = sum(same.values())
        return max(same.get(gram, 0) - discount, 0) / total + discount * len(same) / total * probability(gram[1:])

    for key, logp in zip(model.keys[-1].tolist(), model.logp[-1][0], strict=True):
        assert 2 ** logp == pytest.approx(probability(tuple(key >> 16 * i & 0xFFFF for i in (3, 2, 1, 0))))


def repeated_bytes(texts, length):
    places = {}
    for i, t in enumerate(texts):
        for s in range(len(t) - length + 1):
            places.setdefault(t[s:s + length], []).append((i, s))
    gone = [set() for _ in texts]
    for found in places.values():
        for i, s in found if len(found) > 1 else []:
            gone[i].update(range(s, s + length))
    return gone


def test_passages_in_many_texts_leave_no_large_group_to_sort(documents, monkeypatch):
    rng = random.Random(9)
    passage = prose(rng, 50)
    texts = [f"{prose(rng, 20)}{passage[rng.randrange(4):]}{prose(rng, 20)}" for _ in range(60)]
    settle, left = repeats.settle_blocks, []
    monkeypatch.setattr(repeats, "SORT_KINDS", 8)
    monkeypatch.setattr(repeats, "settle_blocks", lambda *a: left.append(settle(*a)) or left[-1])
    out = {r["doc_id"]: r["n_removed"] for r in repeats.cut_repeats(documents(enumerate(texts)), 200).collect()}
    assert [out[i] for i in range(len(texts))] == [len(g) for g in repeated_bytes(texts, 200)]
    sizes = [r["count"] for r in left[0][1].groupBy("anchor").count().collect()]
    assert sizes and max(sizes) <= 8


def test_surroundings_are_sorted_a_few_anchors_at_a_time(monkeypatch):
    monkeypatch.setattr(repeats, "SORT_BYTES", 4_000)
    together, find = [], repeats.repeated_starts
    monkeypatch.setattr(repeats, "repeated_starts", lambda texts, *a: together.append(sum(map(len, texts))) or find(texts, *a))
    texts = [bytes([65 + n % 50]) * 100 for n in range(200) for _ in range(2)]
    zeros = pa.array([0] * len(texts))
    batch = pa.RecordBatch.from_arrays(
        [pa.array(range(len(texts))), pa.array([n // 2 for n in range(len(texts))]), zeros, zeros, pa.array(texts, pa.binary())],
        ["row", "anchor", "first", "back", "bytes"])
    out = [b.to_pylist() for b in repeats._sort_groups(100)(iter([batch]))]
    assert max(together) <= 2 * 4_000 and sum(together) == 100 * len(texts)
    assert sorted(r["row"] for b in out for r in b) == list(range(len(texts)))


def test_repeated_passages_match_brute_force(documents):
    rng = random.Random(5)
    passage = prose(rng, 30)
    texts = [f"{prose(rng, 8)}{passage[rng.randrange(9):]}{prose(rng, 8)}" for _ in range(12)]
    texts += ["ab" * 60, "short", "", prose(rng, 40), texts[0]]
    length = 50
    gone = repeated_bytes(texts, length)
    out = {r["doc_id"]: r for r in repeats.cut_repeats(documents([*enumerate(texts), (901, None)]), length).collect()}
    for i, t in enumerate(texts):
        kept = "".join(c for k, c in enumerate(t) if k not in gone[i])
        assert out[i]["n_removed"] == len(gone[i])
        assert out[i]["kept_sha256"] == hashlib.sha256(kept.encode()).hexdigest()
    assert out[901]["n_bytes"] == 0


def test_personal_data_patterns_and_repeats():
    # Made-up addresses and numbers.
    text = ("Ann a.b@c.example.org, x@y and 10.0.0.300 but 10.0.0.3; +1 (243) 555-1435. Card 4111 1111 1111 1111, "
            "not 4111 1111 1111 1112. Later: 243 555 1435.")
    plain = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"}
    base, found = personal_data.find_spans(text, personal_data.Potentials(3.0, 0.5, 6.0))
    assert base["email"] == [m.span() for m in re.finditer(plain["email"], text)]
    assert [text[s:e] for s, e in base["ip"] + base["card"]] == ["10.0.0.3", "4111 1111 1111 1111"]
    assert [text[s:e] for s, e in found["phone"]] == ["+1 (243) 555-1435", "243 555 1435"]
    assert found["card"] == base["card"]


def test_beliefs_match_exact_enumeration():
    rng = np.random.default_rng(10)
    kinds = len(personal_data.KINDS) + 1
    for n in range(1, 6):  # trees, on which message passing is exact
        edges = [(int(rng.integers(0, i)), i) for i in range(1, n)]
        chain, skip = edges[::2], edges[1::2]
        labels = np.where(rng.random(n) < 0.2, rng.integers(1, kinds, n), 0)
        features = rng.integers(0, 12, (n, 5))
        weights = personal_data.Potentials(1.0, 0.7, 2.0, rng.normal(size=(12, kinds)))
        graph = personal_data.Graph([(i, i) for i in range(n)], labels, chain, skip, features)
        own = weights.evidence[features].sum(1)
        own[np.arange(n), labels] += np.where(labels > 0, 50.0, weights.outside)
        exact = np.zeros((n, kinds))
        for pick in itertools.product(range(kinds), repeat=n):
            total = sum(own[i, k] for i, k in enumerate(pick))
            total += sum(w * (pick[a] == pick[b]) for w, ends in ((0.7, chain), (2.0, skip)) for a, b in ends)
            exact[np.arange(n), pick] += np.exp(total)
        belief = personal_data.message_passing(graph, weights, 200)
        share = np.exp(belief - belief.max(1, keepdims=True))
        free = labels == 0
        assert np.allclose((share / share.sum(1, keepdims=True))[free], (exact / exact.sum(1, keepdims=True))[free], atol=1e-3)


def test_what_one_place_tells_counts_at_the_others(documents):
    # Made-up numbers. "call" stands before all recognised ones, "code" before numbers of the same form.
    texts = [f"please call +1 243 555 {1000 + i} today, the code {387 + i} 555 {2000 + i * 7} there" for i in range(60)]
    weights = personal_data.learn_potentials(documents(enumerate(texts)))
    plain, told = "the code 387 555 7702 there", "please call 387 555 7702 today"
    phones = lambda text, weights=weights: [text[s:e] for s, e in personal_data.find_spans(text, weights)[1]["phone"]]
    assert phones(plain) == [] and phones(told) == ["387 555 7702"]
    assert phones(f"it was 387 555 7702 again. {told}") == ["387 555 7702"] * 2
    assert phones(f"it was 387 555 7702 again. {told}", weights._replace(skip=0.0)) == ["387 555 7702"]


@pytest.mark.parametrize("repeats_of_it", [1, 3, 10, 500])
def test_every_repeat_of_a_recognised_number_is_found(repeats_of_it):
    # Made-up numbers; some repeats come before the recognised form.
    text = "at 243 555 1435 or +1 243 555 1435" + " then 243 555 1435" * repeats_of_it + " not 987 654 3210"
    found = personal_data.find_spans(text, personal_data.Potentials(2.0, 0.5, 4.6))[1]
    assert len(found["phone"]) == repeats_of_it + 2


def test_scores_use_exact_counts(documents):
    rng = random.Random(7)
    pairs = [(i, prose(rng, 30, 50)) for i in range(40)] + ODD[:3]
    docs = documents(pairs)
    out = {r["doc_id"]: r for r in likelihood.score_corpus(docs, F.col("doc_id") % 5 != 0).collect()}
    tokens = {i: [*(t or "").split(), None] for i, t in pairs}
    seen = [w for i, t in tokens.items() if i % 5 for w in t]
    for i, t in tokens.items():
        want = sum(math.log10((seen.count(w) + 1) / (len(seen) + len(set(seen)) + 1)) for w in t)
        assert out[i]["base_score"] == pytest.approx(want) and out[i]["n_tokens"] == len(t)
        assert out[i]["score"] < 0 and out[i]["train_tokens"] == len(seen)


def test_model_learns_from_every_document(documents, monkeypatch):
    docs = documents([(i, f"own{i} " * 3) for i in range(300)])
    words = likelihood.build_vocabulary(likelihood.count_words(docs), 300)
    before = likelihood.gated_model.initial_parameters(words.model_counts)["inputs"]
    for tokens in (1 << 20, 30):  # one shard, and more than are added up at once
        monkeypatch.setattr(likelihood, "SHARD_TOKENS", tokens)
        after = likelihood.train_model(docs, words)["inputs"]
        assert (after != before).any(1)[2:302].all()


def test_resampling_prefers_the_target(spark, documents):
    rng = random.Random(8)
    good = [(i, " ".join(rng.choices(["sun", "sea", "tree", "hill"], k=30))) for i in range(60)]
    bad = [(i, " ".join(rng.choices(["buy", "now", "sun", "cash"], k=30))) for i in range(60, 120)]
    trusted = spark.range(30).withColumnRenamed("id", "doc_id")
    out = resampling.resample(documents(good + bad + ODD), trusted, keep_share=0.5).collect()
    kept = [r["doc_id"] for r in out if r["kept"]]
    assert len(out) == 125 and len(kept) == 62 and sum(i < 60 for i in kept) == 60


def test_word_model_gradients_follow_its_loss():
    """Every kind of weight is moved a little; documents end inside the window, and the last one stays open."""
    from latetrack.llm import gated_model
    rng = np.random.default_rng(5)
    p = {k: v.astype(np.float64) for k, v in gated_model.initial_parameters(rng.integers(1, 50, 100), width=4).items()}
    p = {k: v + rng.normal(0, 0.3, v.shape) for k, v in p.items()}
    text = rng.integers(0, 100, (7, 3))
    text[3, 1] = 0
    before = np.vstack([np.zeros((1, 3), int), text[:-1]])
    room = tuple(np.empty((7, 3, 4 * k)) for k in (1, 1, 1, 1, 1, 1, 4))

    def loss(p):
        h, total = np.zeros((3, 4)), 0.0
        for was, word in zip(before, text):
            h = gated_model._step(p, np.where((was == 0)[:, None], 0, h), was)[0]
            total -= gated_model._log_probability(p, h, word).sum()
        return total / text.size

    grads, _ = gated_model._gradients(p, np.zeros((3, 4)), before, text, before == 0, room)
    for name, g in grads.items():
        place = np.unravel_index(np.argmax(np.abs(g)), g.shape)
        up, down = ({k: v.copy() for k, v in p.items()} for _ in range(2))
        up[name][place] += 1e-4
        down[name][place] -= 1e-4
        assert abs((loss(up) - loss(down)) / 2e-4 - g[place]) < 1e-5, name


def test_rare_words_need_no_second_choice():
    """All words of the model share one probability; the stand-in for rare words depends on the classes alone."""
    from latetrack.llm import gated_model
    p = gated_model.initial_parameters(np.arange(1, 129), width=4)
    h, ids = np.full((128, 4), 0.5, np.float32), np.arange(128)
    before = gated_model._log_probability(p, h, ids)
    assert np.exp(before).sum() == pytest.approx(1, abs=1e-5)
    p["words"] = p["words"] + np.random.default_rng(1).normal(0, 1, p["words"].shape).astype(np.float32)
    after = gated_model._log_probability(p, h, ids)
    assert after[gated_model.ALONE] == before[gated_model.ALONE] and (after != before).sum() > 100
