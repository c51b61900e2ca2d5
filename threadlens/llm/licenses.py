"""License scan by diagonal voting, in DataFrame functions throughout.

Every document's rolling word pairs are joined with the word pairs of license
templates. A template that a text quotes yields hits on one diagonal: document
position minus template position stays the same. Hits are counted by diagonal,
diagonals next to each other (a word added or left out) are merged, and a merged
span counts when it covers enough different pairs of its template, among them all
that tell the license from its relatives: those with a number and those within a
license's name. A short phrase needs all of its pairs on one diagonal.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# Anything but ASCII characters that are neither digits nor letters.
WORD_BREAKS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_CAPITALS, _SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

# Phrases that name a license, with its label; they must stand word for word.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

# Notices by which authors license their work, with their labels.
NOTICES = {
    "mit-notice": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software "
                  "and associated documentation files (the \"Software\"), to deal in the Software without restriction",
    "apache-2.0": "Licensed under the Apache License, Version 2.0",
    "gpl-3.0": "licensed under the GNU General Public License, version 3",
    "gpl-notice": "This program is free software: you can redistribute it and/or modify it under the terms of the "
                  "GNU General Public License as published by the Free Software Foundation",
    "bsd-notice": "Redistribution and use in source and binary forms, with or without modification, are permitted "
                  "provided that the following conditions are met",
    "isc-notice": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without "
                  "fee is hereby granted",
    "mpl-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License",
    "cc-by": "licensed under CC BY 4.0",
    "cc-by-sa": "licensed under CC BY-SA 4.0",
    "cc-by-nc": "licensed under CC BY-NC 4.0",
    "creative-commons": "licensed under a Creative Commons Attribution",
    "all-rights-reserved": "All rights reserved",
}

# Names that a notice must give word for word: one more word makes another license.
NAMES = ("GNU General Public License", "Apache License", "Mozilla Public License")

PAIR = 2  # words in a rolling k-gram; the shortest phrase has two
MERGE_WITHIN = 2  # diagonals at most this far apart belong to one span
LEAST_COVER = 0.85  # share of a notice's pairs that its span must hold


def license_words(text):
    """A text's words: lower-cased (A-Z only) runs of letters, digits and non-ASCII characters."""
    plain = F.translate(F.coalesce(text, F.lit("")), _CAPITALS, _SMALL)
    return F.filter(F.split(plain, WORD_BREAKS), lambda w: w != "")


def _pairs(words):
    """Hashes of each word with the next one; the last word is paired with nothing."""
    following = F.slice(words, 2, F.greatest(F.size(words), F.lit(1)))
    return F.zip_with(words, following, lambda a, b: F.xxhash64(a, b))


def _whole_pairs(words):
    return F.slice(_pairs(words), 1, F.size(words) - 1)


def template_positions(spark: SparkSession, phrases: dict[str, str], notices: dict[str, str]) -> DataFrame:
    """One row for each word pair of each template: a fixed rule table, small by nature.

    ``needed`` lists the positions of the template's pairs that no text may lack.
    """
    rows = ([(text, label, True) for text, label in phrases.items()]
            + [(text, label, False) for label, text in notices.items()])
    words = license_words(F.col("template"))
    named = F.flatten(F.array(*[_whole_pairs(license_words(F.lit(name))) for name in NAMES]))
    needed = F.filter(F.sequence(F.lit(0), F.size(words) - 2), lambda i: (
        F.get(words, i).rlike("[0-9]") | F.get(words, i + 1).rlike("[0-9]")
        | F.array_contains(named, F.get(_pairs(words), i))))
    return (spark.createDataFrame(rows, "template string, label string, phrase boolean")
            .select("template", "label", "phrase", (F.size(words) - 1).alias("pairs"), needed.alias("needed"),
                    F.posexplode(_whole_pairs(words)).alias("template_at", "hash")))


def scan_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  phrases: dict[str, str] | None = None, notices: dict[str, str] | None = None) -> DataFrame:
    """License spans of every document.

    ``(id_col, n_words, spans)`` with one row for each different pair of id and
    text, so repeated rows give one. ``spans`` lists ``label, phrase, first_word,
    last_word, cover``, sorted; it is empty for null, empty and other texts
    without a license. Positions count words from 0.
    """
    spark = docs.sparkSession
    templates = template_positions(spark, PHRASES if phrases is None else phrases,
                                   NOTICES if notices is None else notices)
    words = license_words(F.col("text"))
    # a row for position 0 always stays, so that documents without hits are kept
    places = (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
              .select("id", F.xxhash64("text").alias("text_key"), words.alias("words"))
              .select("id", "text_key", F.size("words").alias("n_words"),
                      F.posexplode_outer(_pairs(F.col("words"))).alias("at", "hash")))
    hits = (places.join(F.broadcast(templates), "hash", "left")
            .where(F.col("template").isNotNull() | (F.coalesce("at", F.lit(0)) == 0)))
    key = ["id", "text_key", "n_words"]
    voted = (hits.groupBy(*key, "template", "label", "phrase", "pairs", (F.col("at") - F.col("template_at")).alias("diagonal"))
             .agg(F.collect_set("template_at").alias("covered"), F.first("needed").alias("needed"),
                  F.min("at").alias("first"), F.max("at").alias("last")))
    # a span starts where a diagonal is far from the one before; phrases never merge
    beside = Window.partitionBy(*key, "template").orderBy("diagonal")
    apart = F.col("phrase") | (F.coalesce(F.col("diagonal") - F.lag("diagonal").over(beside), F.lit(1 << 30)) > MERGE_WITHIN)
    spans = (voted.withColumn("span", F.sum(apart.cast("int")).over(beside))
             .groupBy(*key, "template", "label", "phrase", "pairs", "span")
             .agg(F.array_distinct(F.flatten(F.collect_list("covered"))).alias("covered"), F.first("needed").alias("needed"),
                  F.min("first").alias("first_word"), (F.max("last") + PAIR - 1).alias("last_word"))
             .withColumn("cover", F.size("covered") / F.col("pairs")))
    whole = F.size(F.array_except("needed", "covered")) == 0
    proven = F.when(F.col("template").isNotNull() & whole & (F.col("cover") >= F.when(F.col("phrase"), 1.0).otherwise(LEAST_COVER)),
                    F.struct("label", "phrase", "first_word", "last_word", "cover"))
    return (spans.groupBy(*key).agg(F.sort_array(F.collect_list(proven)).alias("spans"))
            .select(F.col("id").alias(id_col), F.col("n_words").cast("bigint").alias("n_words"), "spans"))
