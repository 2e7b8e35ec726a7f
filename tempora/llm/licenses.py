"""License notices in texts, found by diagonal voting.

Every run of :data:`GRAM` words of a text is joined with the places where known
notices have it. A place in the text less the place in the notice is a
diagonal: where a text quotes a notice, all its runs fall on one, and a word
more or less moves the rest to a neighbouring one. So runs vote for diagonals,
neighbours merge, and only texts with enough votes are compared word by word.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tempora.llm.words import ALPHANUMERIC_LOWER, read_words, signed, slices, window_hashes
from tempora.session import new_location
from tempora.sources.tables import save_and_reload

GRAM = 3
# Runs of words in all templates up to which every task gets a copy of them.
MAX_BROADCAST = 100_000
_WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
FOUND = "array<struct<label: string, phrase: boolean, first: bigint, similarity: double>>"

# Short phrases that name a license. They count only where they stand word for word.
PHRASES = {
    "under the MIT License": "mit",
    "Apache License, Version 2": "apache-2",
    "CC BY-NC": "cc-by-nc",
}

# Sentences of license notices, which may differ in some words.
NOTICES = {
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
    "associated documentation files, to deal in the Software without restriction": "mit",
    "you may not use this file except in compliance with the License": "apache-2",
    "This work is licensed under the GNU General Public License": "gpl",
    "you can redistribute it and/or modify it under the terms of the GNU General Public License": "gpl",
    "Redistribution and use in source and binary forms, with or without modification, are permitted": "bsd",
    "licensed under a Creative Commons Attribution-NonCommercial 4.0 International License": "cc-by-nc",
    "licensed under a Creative Commons Attribution-ShareAlike 4.0 International License": "cc-by-sa",
    "This Source Code Form is subject to the terms of the Mozilla Public License": "mpl-2",
}


def _hashes(text: str) -> list[int]:
    return read_words([text], ALPHANUMERIC_LOWER).hash.tolist()


def common_length(a: Sequence[int], b: Sequence[int]) -> int:
    """The length of the longest common subsequence, with a row of bits per item of ``b``."""
    places: dict[int, int] = {}
    for i, item in enumerate(a):
        places[item] = places.get(item, 0) | 1 << i
    every = (1 << len(a)) - 1
    row = every
    for item in b:
        kept = row & places.get(item, 0)
        row = (row + kept | row - kept) & every
    return len(a) - row.bit_count()


class Templates:
    """The phrases and notices to look for, numbered."""

    def __init__(self, phrases: Mapping[str, str], notices: Mapping[str, str], similarity: float):
        self.labels = [*phrases.values(), *notices.values()]
        self.words = [_hashes(t) for t in [*phrases, *notices]]
        self.phrases, self.similarity = len(phrases), similarity
        if short := [t for t, w in zip([*phrases, *notices], self.words, strict=True) if len(w) < GRAM]:
            raise ValueError(f"templates need {GRAM} words or more: {short}")

    def errors(self, number: int) -> int:
        """How many of a template's words may be missing."""
        return 0 if number < self.phrases else int((1 - self.similarity) * len(self.words[number]))

    def rows(self) -> list[tuple[int, int, int, int, int]]:
        """(gram, template, place, slack, votes): each run of words, and what its template demands."""
        out = []
        for number, words in enumerate(self.words):
            missing = self.errors(number)
            grams = signed(window_hashes(read_hashes(words), GRAM)).tolist()
            out += [(g, number, at, missing, max(1, len(grams) - GRAM * missing)) for at, g in enumerate(grams)]
        return out

    def compare(self, words: list[int], found: Sequence[dict]) -> list[dict]:
        """The candidates that hold, with the share of the template's words that stand in order."""
        out = []
        for place in found:
            number, first, last = place["template"], place["first"], place["last"]
            template, slack = self.words[number], self.errors(number)
            there = words[max(0, first - slack) : last + len(template) + slack]
            share = common_length(template, there) / len(template)
            if share >= (self.similarity if number >= self.phrases else 1):
                out.append({"label": self.labels[number], "phrase": number < self.phrases, "first": max(0, first), "similarity": share})
        return out


def read_hashes(words: list[int]):
    return pd.array(words, dtype="uint64").to_numpy("uint64")


def word_count(text: str) -> Column:
    """The number of words of a text, 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(_WORD)), F.lit(0)).cast("bigint")


def _grams():
    def grams(text: pd.Series) -> pd.Series:
        out = []
        texts = text.tolist()
        for part in slices(texts):
            words = read_words(texts[part], ALPHANUMERIC_LOWER)
            runs = signed(window_hashes(words.hash, GRAM))
            out += [runs[a : max(a, b - GRAM + 1)] for a, b in zip(words.first[:-1], words.first[1:], strict=True)]
        return pd.Series(out, dtype=object)

    grams.__annotations__ = {"text": pd.Series, "return": pd.Series}
    return F.pandas_udf(grams, "array<bigint>")


def _compare(templates: Templates):
    def compare(text: pd.Series, places: pd.Series) -> pd.Series:
        return pd.Series([templates.compare(_hashes(t), p) for t, p in zip(text, places, strict=True)], dtype=object)

    compare.__annotations__ = {"text": pd.Series, "places": pd.Series, "return": pd.Series}
    return F.pandas_udf(compare, FOUND)


def find_licenses(
    docs: DataFrame, key: str = "doc_id", text: str = "text", phrases: Mapping[str, str] = PHRASES,
    notices: Mapping[str, str] = NOTICES, similarity: float = 0.8, found: str = "found",
) -> DataFrame:
    """``docs`` with the column ``found``: every license phrase and notice in the text.

    Words are runs of digits, letters and non-ASCII characters, with A-Z
    lower-cased. A place has its ``label``, whether it is a whole ``phrase``, the
    position of its ``first`` word (for a notice, within the words that may be
    missing), and its ``similarity``: the share of the notice's words that stand
    there in order, at least ``similarity``. Texts without any, empty and NULL
    ones have an empty list. Rows are told apart by key and text, so repeated
    keys do no harm. A column already named ``found`` is replaced.
    """
    spark, templates = docs.sparkSession, Templates(phrases, notices, similarity)
    # A struct of NULL equals another one.
    docs = docs.drop(found).withColumn("_row", F.struct(F.col(key).alias("key"), F.xxhash64(text).alias("hash")))
    rows = templates.rows()
    known = spark.createDataFrame(rows, "gram bigint, template int, place int, slack int, votes int")
    known = known.hint("broadcast" if len(rows) <= MAX_BROADCAST else "merge")
    votes = (
        docs.select("_row", F.posexplode(_grams()(text)).alias("at", "gram")).join(known, "gram")
        .groupBy("_row", "template", "slack", "votes", (F.col("at") - F.col("place")).alias("diagonal"))
        .agg(F.collect_set("place").alias("places"))
    )
    along = Window.partitionBy("_row", "template").orderBy("diagonal")
    apart = F.coalesce(F.col("diagonal") - F.lag("diagonal").over(along) > F.col("slack"), F.lit(True))
    merged = (
        votes.withColumn("apart", apart.cast("int")).withColumn("band", F.sum("apart").over(along))
        .groupBy("_row", "template", "votes", "band")
        .agg(F.min("diagonal").alias("first"), F.max("diagonal").alias("last"),
             F.size(F.array_distinct(F.flatten(F.collect_list("places")))).alias("cast"))
        .where(F.col("cast") >= F.col("votes"))
    )
    # Stored, so that Spark knows its size and moves no texts if it is small.
    places = save_and_reload(
        merged.groupBy("_row").agg(F.collect_list(F.struct("template", "first", "last")).alias("_places")),
        new_location(spark, "license-places"),
    )
    texts = docs.select("_row", F.col(text).alias("_text")).join(places, "_row").dropDuplicates(["_row"])
    checked = save_and_reload(
        texts.select("_row", F.array_sort(_compare(templates)("_text", "_places")).alias(found)), new_location(spark, "licenses")
    )
    return docs.join(checked, "_row", "left").withColumn(found, F.coalesce(found, F.expr(f"cast(array() AS {FOUND})"))).drop("_row")
