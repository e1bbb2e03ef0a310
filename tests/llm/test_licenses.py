"""Licence phrases against a plain search, and notices with changed words; texts are made up for the test."""

import random

from latetrack.llm import licenses


def plain(text):
    words, places = [w for w in "".join(c if c.isalnum() else " " for c in (text or "").lower()).split()], []
    for label, phrase in licenses.PHRASES:
        want = phrase.split()
        places += [(i, label) for i in range(len(words)) if words[i:i + len(want)] == want]
    starts = [i for i, _ in places]
    return len(words), len(places), min(starts, default=None), max(starts, default=None), ",".join(sorted({x for _, x in places}))


def test_phrases_match_a_plain_search(documents):
    rng = random.Random(12)
    parts = ["CC", "by", "MIT", "License", "gnu general", "public", "apache license", "the", "GNU General Public License,", "CC BY-CC BY."]
    docs = [(i, " ".join(rng.choices(parts, k=rng.randrange(1, 30)))) for i in range(200)]
    docs += [(900, None), (901, ""), (902, ".,"), (903, "license"), (904, "cc by " * 30_000), (905, docs[0][1]), (905, docs[0][1]), (905, "MIT license")]
    out = licenses.scan_licenses(documents(docs)).collect()
    got = sorted(((r["doc_id"], r["n_words"], r["n_base"], r["first_word"], r["last_word"], r["base_labels"]) for r in out), key=str)
    assert got == sorted(((i, *plain(t)) for i, t in docs), key=str)
    assert all((r["score"] > 0) == (r["labels"] != "") for r in out)


def test_notices_are_found_in_spite_of_changes(documents):
    notice = dict(licenses.NOTICES)["bsd"]
    words = notice.split()
    changed = " ".join(["and"] + words[:6] + ["any"] + words[6:9] + words[10:])  # one word more, one less
    out = {r["doc_id"]: r for r in licenses.scan_licenses(documents(
        [(1, f"Notes. {notice}."), (2, changed), (3, " ".join(words[:9])), (4, " ".join(reversed(words)))])).collect()}
    assert [out[i]["labels"] for i in (1, 2, 3, 4)] == ["bsd", "bsd", "", ""]
    assert out[1]["score"] == 1 and 0.8 <= out[2]["score"] < 1 and out[1]["base_labels"] == "" and out[1]["first_word"] is None


def test_places_and_empty_tables(documents):
    found = licenses.find_licenses(documents([(1, "see the MIT License or CC BY 4.0")])).orderBy("first").collect()
    assert [(r["label"], r["first"], r["last"]) for r in found] == [("mit", 2, 3), ("cc-by", 5, 6)]
    assert licenses.scan_licenses(documents([])).count() == 0
