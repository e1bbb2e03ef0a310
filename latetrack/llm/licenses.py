"""Find licence phrases and notices in texts by diagonal voting.

Every run of k words of a document is joined with the places where the same run stands in a licence
template. All hits of one unbroken copy share the difference of the two places, their diagonal, so a
diagonal with many votes marks a copy. Inserted or missing words shift the rest of a copy to a
diagonal nearby; such neighbours are merged before the span is judged.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# Phrases that name a licence; they count wherever their words stand in a row.
PHRASES = [
    ("gpl", "gnu general public license"),
    ("apache", "apache license"),
    ("cc-by", "cc by"),
    ("mit", "mit license"),
]
# Wording of common licence notices; most of a notice's words must be there.
NOTICES = [
    ("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
            "Public License as published by the Free Software Foundation"),
    ("lgpl", "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser "
             "General Public License as published by the Free Software Foundation"),
    ("apache", 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
               "compliance with the License"),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
            'documentation files (the "Software"), to deal in the Software without restriction'),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
            "the following conditions are met"),
    ("mpl", "This Source Code Form is subject to the terms of the Mozilla Public License"),
    ("cc-by", "This work is licensed under a Creative Commons Attribution 4.0 International License"),
    ("cc-by-sa", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License"),
    ("cc-by-nc", "Licensed under CC BY-NC 4.0"),
    ("cc-by-sa", "Licensed under CC BY-SA 4.0"),
]
NO_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# Words in a run: phrases vote by the shorter runs, notices by the longer ones.
SHORT, LONG = 2, 4
# Diagonals at most this far apart belong to one copy of a notice, which needs this share of its words.
DRIFT = 3
AGREEMENT = 0.8


def _words(text: Column) -> Column:
    """Lower-case words; digits, letters and all characters beyond ASCII belong to words. Null: none."""
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), NO_WORD), "")


def _pairs(hashes: Column, skip: int) -> Column:
    """Each hash combined with the one ``skip`` places on; null past the end."""
    return F.zip_with(hashes, F.slice(hashes, skip + 1, F.size(hashes)), lambda a, b: F.shiftleft(a, skip).bitwiseXOR(b))


def _runs(rows: DataFrame, keep: list[str], at: str) -> DataFrame:
    """One row per run of SHORT and of LONG words in ``words``: its start, its length k and its hash."""
    hashed = rows.select(*keep, "words", F.transform("words", lambda w: F.xxhash64(w)).alias("h"))
    short = hashed.select(*keep, "words", _pairs(F.col("h"), 1).alias("short"))
    both = short.select(*keep, "words", F.size("words").alias("n"), F.concat("short", _pairs(F.col("short"), SHORT)).alias("runs"))
    # The outer form keeps Spark from repeating the hashing in a filter for empty arrays.
    found = both.select(*keep, "words", "n", F.posexplode_outer("runs").alias("p", "run"))
    return found.select(*keep, "words", (F.col("p") % F.greatest("n", F.lit(1))).alias(at),
                        F.when(F.col("p") < F.col("n"), SHORT).otherwise(LONG).alias("k"), "run")


def template_table(spark: SparkSession, phrases: list[tuple[str, str]], notices: list[tuple[str, str]]) -> DataFrame:
    """The templates' ids, labels, words, and whether each is a phrase."""
    rows = [(i, label, [w for w in re.split(NO_WORD, text.lower()) if w], i < len(phrases))
            for i, (label, text) in enumerate([*phrases, *notices])]
    short = [text for i, _, words, phrase in rows if len(words) < (SHORT if phrase else LONG) for text in [" ".join(words)]]
    if short:
        raise ValueError(f"templates with too few words: {short}")
    return spark.createDataFrame(rows, "template int, label string, words array<string>, phrase boolean")


def find_licenses(docs: DataFrame, phrases: list[tuple[str, str]] | None = None,
                  notices: list[tuple[str, str]] | None = None) -> DataFrame:
    """Places of licence phrases and notices: doc_id, text_hash, label, phrase, first, last, agreement.

    ``first`` and ``last`` are the copy's first and last word in the document, counted from 0, and
    ``agreement`` is the share of the template's words that stand there. Phrases need all of their
    words in a row, notices ``AGREEMENT`` of theirs. ``text_hash`` tells texts under one id apart; rows
    that repeat id and text give one result. Null and empty texts hold nothing.
    """
    templates = template_table(docs.sparkSession, PHRASES if phrases is None else phrases, NOTICES if notices is None else notices)
    lengths = templates.select("template", "label", "phrase", F.size("words").alias("length"))
    known = (_runs(templates, ["template", "phrase"], "q").where("run is not null")
             .where((F.col("k") == SHORT) == F.col("phrase"))
             .select("template", "q", "run", F.col("k").alias("_k"), F.slice("words", F.col("q") + 1, F.col("k")).alias("_run_words")))
    texts = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), _words(F.col("text")).alias("words"))
    # A few hundred rows: one per word of the templates.
    hits = (_runs(texts, ["doc_id", "text_hash"], "p").join(F.broadcast(known), "run")
            .where((F.col("k") == F.col("_k")) & (F.slice("words", F.col("p") + 1, F.col("k")) == F.col("_run_words"))))
    place = ["doc_id", "text_hash", "template"]
    votes = (hits.select(*place, (F.col("p") - F.col("q")).alias("diagonal"), "q", "k")
             .groupBy(*place, "diagonal", "k").agg(F.collect_set("q").alias("runs")).join(F.broadcast(lengths), "template"))
    along = Window.partitionBy(*place).orderBy("diagonal")
    far = F.col("phrase") | (F.col("diagonal") - F.lag("diagonal").over(along) > DRIFT)
    copies = (votes.withColumn("new", F.coalesce(far, F.lit(True)).cast("int")).withColumn("copy", F.sum("new").over(along))
              .groupBy(*place, "copy", "label", "phrase", "length", "k")
              .agg(F.flatten(F.collect_list("runs")).alias("runs"),
                   F.min(F.col("diagonal") + F.array_min("runs")).alias("first"),
                   F.max(F.col("diagonal") + F.array_max("runs") + F.col("k") - 1).alias("last")))
    covered = F.size(F.array_distinct(F.flatten(F.transform("runs", lambda q: F.sequence(q, q + F.col("k") - 1)))))
    judged = copies.withColumn("agreement", covered / F.col("length"))
    whole = F.when(F.col("phrase"), F.col("agreement") == 1).otherwise(F.col("agreement") >= AGREEMENT)
    return judged.where(whole).select("doc_id", "text_hash", "label", "phrase", "first", "last", "agreement")


def scan_licenses(docs: DataFrame, phrases: list[tuple[str, str]] | None = None,
                  notices: list[tuple[str, str]] | None = None) -> DataFrame:
    """One row per document with the licences it names.

    Returns doc_id, n_words, n_base (places of phrases), first_word and last_word (smallest and largest
    start of one; null if none), base_labels (of phrases), labels (of notices too; both sorted and joined
    by commas) and score (the best agreement, 0 without any). Null texts are empty; other columns are
    ignored.
    """
    start, phrase = F.when(F.col("phrase"), F.col("first")), F.col("phrase")
    labels = lambda c: F.array_join(F.array_sort(F.collect_set(c)), ",")
    found = find_licenses(docs, phrases, notices).groupBy(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash")).agg(
        F.count_if(phrase).alias("n_base"), F.min(start).cast("long").alias("first_word"), F.max(start).cast("long").alias("last_word"),
        labels(F.when(phrase, F.col("label"))).alias("base_labels"), labels("label").alias("labels"), F.max("agreement").alias("score"))
    sizes = docs.select("doc_id", F.xxhash64("text").alias("_text"), F.size(_words(F.col("text"))).cast("long").alias("n_words"))
    return sizes.join(found, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("_text") == F.col("_hash")), "left").select(
        "doc_id", "n_words", F.coalesce("n_base", F.lit(0)).alias("n_base"), "first_word", "last_word",
        F.coalesce("base_labels", F.lit("")).alias("base_labels"), F.coalesce("labels", F.lit("")).alias("labels"),
        F.coalesce("score", F.lit(0.0)).alias("score"))


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licences named in every document."""
    return scan_licenses(spark.read.parquet(f"{tables_dir}/documents.parquet"))
