"""The whole preparation of a corpus on a small table; all texts are made up for the test."""

import random

import corpus_pipeline

SPEECH = {"aa": ["kalo", "mira", "tona", "sel", "buro", "pami", "lito", "vera"], "bb": ["schru", "pfint", "gewort", "zum", "krafz", "dorn", "helb", "wicht"]}


def test_pipeline_drops_what_it_should_and_keeps_the_rest(spark, tmp_path):
    rng = random.Random(6)
    text = lambda lang, n: " ".join(rng.choice(SPEECH[lang]) + rng.choice(["", "s", "ta", "lo"]) for _ in range(n))
    rows = [(i, text(lang, 80), lang, "web" if i % 3 else "news", None, i) for i, lang in enumerate(["aa", "bb"] * 60)]
    leaked = text("aa", 30)
    rows += [(200, rows[5][1], "bb", "web", None, 1), (201, rows[5][1].replace("zum", "zur", 1), "bb", "web", None, 1),  # near copies
             (202, f"{text('aa', 40)} {leaked} {text('aa', 20)}", "aa", "news", None, 1),
             (203, None, "aa", "web", None, 1), (204, "123 456", None, None, None, None), (205, text("aa", 40_000), "aa", "news", None, 1),
             rows[7], rows[7]]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, shard_note int")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, leaked), (2, None)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    assert [name for name, _ in corpus_pipeline.STAGES] == ["language", "near copies", "benchmark leaks", "source mix", "shards"]
    kept, seen = docs, []
    for name, stage in corpus_pipeline.STAGES:
        kept = stage(spark, kept, str(tmp_path)).checkpoint()
        seen.append({r["doc_id"] for r in kept.select("doc_id").distinct().collect()})
        if name != "shards":
            assert kept.columns == docs.columns
    language, copies, leaks, mixed, shards = seen
    assert not language & {203, 204} and len(language) >= 120
    assert len(copies & {5, 200, 201}) == 1 and language - copies <= {5, 200, 201}
    assert copies - leaks == {202} and 205 in leaks and mixed <= leaks and shards == mixed
    assert {"shard", "slot"} <= set(kept.columns)
    whole = corpus_pipeline.run(spark, str(tmp_path))
    assert whole.count() == kept.count()
