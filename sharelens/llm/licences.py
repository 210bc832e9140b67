"""Licence notices in documents, found by votes along diagonals.

Every run of three words in a document is joined by its hash to the places where
the same run stands in a template. A copy of the template then votes again and again
for one diagonal, the place in the document less that in the template. An inserted or
missing word moves the rest of the copy to a neighbouring diagonal, so neighbours are
merged. A merged span holds the template if enough of its runs voted and the span is
hardly longer than the template.

Short phrases count only where they stand word for word, which is where every run of
the phrase voted for the same diagonal.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

RUN_WORDS = 3
# Diagonals at most so far apart belong to one copy: words put in or left out.
NEIGHBOURS = 3
# Least share of a template's runs, and most words of a span for each of the template's.
MIN_SHARE = 0.6
MAX_STRETCH = 1.3

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
WORD_OF_ANY_CASE = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

# Phrases that name a licence where they stand word for word.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

# Notices that licences ask for or begin with.
NOTICES = {
    "licensed under the gnu general public license version 3": "gpl-3",
    "this program is free software you can redistribute it and or modify it under the terms of the gnu general public "
    "license as published by the free software foundation": "gpl",
    "licensed under the apache license version 2 0 the license you may not use this file except in compliance with the "
    "license": "apache-2",
    "permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
    "documentation files the software to deal in the software without restriction": "mit",
    "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby "
    "granted": "isc",
    "redistribution and use in source and binary forms with or without modification are permitted provided that the "
    "following conditions are met": "bsd",
    "this source code form is subject to the terms of the mozilla public license v 2 0": "mpl-2",
    "this work is licensed under a creative commons attribution 4 0 international license": "cc-by",
    "this work is licensed under a creative commons attribution sharealike 4 0 international license": "cc-by-sa",
    "this work is licensed under a creative commons attribution noncommercial 4 0 international license": "cc-by-nc",
}


def _runs(words: str) -> Column:
    """The hash of the run that starts at each word."""
    return F.transform(F.slice(words, 1, F.greatest(F.size(words) - RUN_WORDS + 1, F.lit(0))), lambda word, at: F.xxhash64(
        word, *[F.get(words, at + k) for k in range(1, RUN_WORDS)]))


def _words(text: str) -> Column:
    return F.regexp_extract_all(F.translate(text, UPPER, LOWER), F.lit(WORD), F.lit(0))


def scan_licences(docs: DataFrame, phrases: Mapping[str, str] = PHRASES, notices: Mapping[str, str] = NOTICES,
                  doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with what they say about licences.

    Behind its columns: ``n_words``; ``n_phrases``, the number of places where one of ``phrases`` stands, with
    ``first_word`` and ``last_word``, the first and last such place (words from 0; null without one); ``phrase_labels``;
    ``labels``, those of ``notices`` too; and ``score``, the largest share of a template that one span holds. Labels are
    sorted and comma-joined, and empty if there are none. Both mappings give each text's label; texts need three words.

    Missing and empty texts have no words. Rows that repeat a document are judged alike. Columns named like the added
    ones are replaced.
    """
    templates = [F.struct(F.lit(at).alias("template"), F.lit(words).alias("text"), F.lit(label).alias("label"), F.lit(exact).alias("exact"))
                 for at, (words, label, exact) in enumerate([*((*item, True) for item in phrases.items()),
                                                             *((*item, False) for item in notices.items())])]
    docs = docs.drop("n_words", "n_phrases", "first_word", "last_word", "phrase_labels", "labels", "score")
    docs = docs.withColumn("_scan_key", F.xxhash64(doc_id, text))
    known = docs.sparkSession.range(1).select(F.inline(F.array(*templates))).withColumn("words", _words("text"))
    known = known.select("template", "label", "exact", F.size("words").alias("length"), F.posexplode(_runs("words")).alias("at", "run"))
    runs = docs.select("_scan_key", _words(text).alias("words")).select("_scan_key", F.posexplode(_runs("words")).alias("place", "run"))
    # The templates are those given in the call: a few hundred runs, whatever the corpus.
    votes = runs.join(F.broadcast(known), "run")
    copy = ["_scan_key", "template", "label", "exact", "length"]
    diagonals = (votes.groupBy(*copy, (F.col("place") - F.col("at")).alias("diagonal"))
                 .agg(F.count_distinct("at").alias("votes"), F.min("place").alias("first"), F.max("place").alias("last")))
    # A phrase's diagonals are never merged: each is a place of its own.
    order = Window.partitionBy("_scan_key", "template").orderBy("diagonal")
    beside = F.col("diagonal") - F.lag("diagonal").over(order) <= NEIGHBOURS
    spans = (diagonals.withColumn("new", F.when(beside & ~F.col("exact"), 0).otherwise(1))
             .withColumn("span", F.sum("new").over(order)).groupBy(*copy, "span")
             .agg(F.sum("votes").alias("votes"), F.min("first").alias("first"), (F.max("last") + RUN_WORDS).alias("end")))
    share = F.least(F.lit(1.0), F.col("votes") / (F.col("length") - RUN_WORDS + 1))
    spans = spans.withColumn("share", F.when(F.col("end") - F.col("first") <= MAX_STRETCH * F.col("length"), share).otherwise(0.0))
    phrase = F.col("exact") & (F.col("share") == 1)
    joined = lambda held: F.array_join(F.sort_array(F.collect_set(F.when(held, F.col("label")))), ",")
    found = spans.groupBy("_scan_key").agg(
        F.count_if(phrase).alias("n_phrases"), F.min(F.when(phrase, F.col("first"))).cast("bigint").alias("first_word"),
        F.max(F.when(phrase, F.col("first"))).cast("bigint").alias("last_word"), joined(phrase).alias("phrase_labels"),
        joined(phrase | ~F.col("exact") & (F.col("share") >= MIN_SHARE)).alias("labels"), F.max("share").alias("score"))
    words = F.coalesce(F.regexp_count(text, F.lit(WORD_OF_ANY_CASE)), F.lit(0)).cast("bigint")
    none = {"n_phrases": F.lit(0), "phrase_labels": F.lit(""), "labels": F.lit(""), "score": F.lit(0.0)}
    return (docs.withColumn("n_words", words).join(found, "_scan_key", "left").drop("_scan_key")
            .withColumns({name: F.coalesce(name, value) for name, value in none.items()}))
