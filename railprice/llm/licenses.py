"""Finding license notices and mentions in texts by diagonal voting.

Every run of words of a text is looked up among the places of the known notices. Runs that
belong to one copy of a notice lie on one diagonal: place in the text minus place in the
notice. Words that were put in or left out move the rest to a neighbouring diagonal, so
neighbours are merged into one span. A span counts if it holds enough of the notice's words.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from railprice.llm.common import python_stage
from railprice.llm.words import LOWER, NOT_ALPHANUMERIC, signed, utf8, window_hashes, word_hashes
from railprice.session import broadcast_if_small

# Phrases that name a license. Each place counts, word by word.
PHRASES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}
# Opening statements of common notices, as their licenses word them.
NOTICES = {
    "Released under the MIT License.": "mit",
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
    "associated documentation files (the \"Software\"), to deal in the Software without restriction": "mit",
    "Licensed under the Apache License, Version 2.0": "apache",
    "This work is licensed under the GNU General Public License, version 3.": "gpl",
    "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
    "General Public License as published by the Free Software Foundation": "gpl",
    "Redistribution and use in source and binary forms, with or without modification, are permitted "
    "provided that the following conditions are met": "bsd",
    "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee "
    "is hereby granted": "isc",
    "This Source Code Form is subject to the terms of the Mozilla Public License": "mpl",
    "Licensed under CC BY 4.0.": "cc-by",
    "Licensed under CC BY-SA 4.0.": "cc-by-sa",
    "Licensed under CC BY-NC 4.0.": "cc-by-nc",
}
PHRASE_RUN, NOTICE_RUN = 2, 4
# Up to so many words in a row may be put in or left out of a notice.
SHIFT = 3
LEAST_SHARE = 0.8
# Each text also sends one run with this hash, which is always found, so that texts without
# any license stay in the result.
MARKER = 0


def _words(text: str | bytes | None) -> np.ndarray:
    return word_hashes(text.encode() if isinstance(text, str) else text, NOT_ALPHANUMERIC, LOWER)


def notice_places(phrases: dict, notices: dict) -> list[tuple]:
    """``run`` (hash), ``notice`` (its number), ``label``, ``phrase``, ``words`` (of the
    notice) and ``place`` for every run of words of the phrases and notices."""
    rows = [(MARKER, None, None, None, None, None)]
    every = [(text, label, True) for text, label in phrases.items()]
    every += [(text, label, False) for text, label in notices.items()]
    for number, (text, label, phrase) in enumerate(every):
        words = _words(text)
        runs = signed(window_hashes(words, PHRASE_RUN if phrase else NOTICE_RUN)).tolist()
        if not runs:
            raise ValueError(f"too short to be looked up: {text!r}")
        rows += [(run, number, label, phrase, len(words), place) for place, run in enumerate(runs)]
    return rows


def _runs(batches):
    """All runs of each text: the marker, those of phrases, then those of notices."""
    for batch in batches:
        sizes, runs = [], []
        for raw in utf8(batch.column("text")):
            words = _words(raw)
            sizes.append(len(words))
            runs.append(np.concatenate(([MARKER], signed(window_hashes(words, PHRASE_RUN)),
                                        signed(window_hashes(words, NOTICE_RUN)))))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("text_hash"), pa.array(sizes, pa.int64()),
             pa.array(runs, pa.list_(pa.int64()))], names=["doc_id", "text_hash", "n_words", "runs"])


def find_licenses(docs: DataFrame, phrases: dict = PHRASES, notices: dict = NOTICES) -> DataFrame:
    """One row per document: ``doc_id``, ``n_words``, ``n_base`` (places of ``phrases``),
    ``first_word`` and ``last_word`` (start of the first and last of these, from 0),
    ``base_labels`` (of these), ``labels`` (also of ``notices``) and ``score``, the largest
    share of a notice that a labelled place holds: 1 for whole ones, 0 without a label.

    Words are runs of ASCII letters, digits and characters beyond ASCII; A-Z count as lower
    case. Labels are distinct, sorted and joined by commas; without any, they are empty. A
    notice may be changed: ``LEAST_SHARE`` of its words have to stand in runs of
    ``NOTICE_RUN``. Null texts have no words. Repeated rows and null ids are kept row by row.
    Words are compared by 64-bit hashes.
    """
    places = docs.sparkSession.createDataFrame(
        notice_places(phrases, notices), "run LONG, notice INT, label STRING, phrase BOOLEAN, words INT, place INT")
    rows = docs.select(F.col("doc_id").cast("long"), "text", F.xxhash64("text").alias("text_hash"))
    runs = python_stage(rows, _runs, "doc_id LONG, text_hash LONG, n_words LONG, runs ARRAY<LONG>")
    text, notice = ["doc_id", "text_hash", "n_words"], ["notice", "label", "phrase", "words"]
    found = runs.select(*text, F.posexplode("runs").alias("at", "run")).join(broadcast_if_small(places), "run")
    phrase_runs = F.greatest(F.col("n_words") - PHRASE_RUN + 1, F.lit(0))
    start = F.col("at") - 1 - F.when(F.col("phrase"), 0).otherwise(phrase_runs)
    # Equal rows vote together: places are sets, and the markers count the rows.
    diagonals = (found.withColumn("diagonal", start - F.col("place")).groupBy(*text, *notice, "diagonal")
                 .agg(F.collect_set("place").alias("places"), F.count("*").alias("copies")))
    along = Window.partitionBy(*text, "notice").orderBy("diagonal")
    apart = F.col("diagonal") - F.lag("diagonal").over(along) > F.when(F.col("phrase"), 0).otherwise(SHIFT)
    spans = (diagonals.withColumn("apart", F.coalesce(apart, F.lit(False)).cast("int"))
             .withColumn("span", F.sum("apart").over(along)).groupBy(*text, *notice, "span")
             .agg(F.flatten(F.collect_list("places")).alias("places"), F.min("diagonal").alias("start"),
                  F.max("copies").alias("copies")))
    length = F.when(F.col("phrase"), PHRASE_RUN).otherwise(NOTICE_RUN)
    held = F.array_distinct(F.flatten(F.transform("places", lambda p: F.sequence(p, p + length - 1))))
    spans = spans.withColumn("share", F.size(held) / F.col("words"))
    base = F.col("phrase") & (F.col("share") == 1)
    label = F.when(base | (~F.col("phrase") & (F.col("share") >= LEAST_SHARE)), F.col("label"))
    joined = [F.array_join(F.array_sort(F.collect_set(labels)), ",") for labels in (F.when(base, F.col("label")), label)]
    return (spans.groupBy(*text).agg(
                F.count(F.when(base, 1)).alias("n_base"), F.min(F.when(base, F.col("start"))).alias("first_word"),
                F.max(F.when(base, F.col("start"))).alias("last_word"), joined[0].alias("base_labels"),
                joined[1].alias("labels"), F.coalesce(F.max(F.when(label.isNotNull(), F.col("share"))), F.lit(0.0)).alias("score"),
                F.max(F.when(F.col("notice").isNull(), F.col("copies"))).alias("copies"))
            .withColumn("copy", F.explode(F.sequence(F.lit(1).cast("long"), "copies"))).drop("copy", "copies", "text_hash"))
