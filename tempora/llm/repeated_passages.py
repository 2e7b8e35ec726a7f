"""Removing passages that documents with a lower key already hold.

The corpus is parsed relative to itself, in the manner of relative Lempel-Ziv
compression, with the documents of lower keys as the reference:

1. Each text is cut into blocks where its content says so: consecutive windows
   whose smallest hashed :data:`GRAM`-word run is the same one. Equal passages
   are cut alike wherever they stand.
2. A block that a lower key also holds is a factor: all its windows repeat.
3. A passage need not start and end with a block. Where texts share a block's
   smallest run but not the whole block, its windows are compared one by one.

Only documents with such blocks travel with their texts, and only windows at
factor boundaries are listed.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tempora.llm.words import SPACED, mix, read_words, signed, slices, window_hashes
from tempora.session import new_location
from tempora.sources.tables import save_and_reload

GRAM = 8
_OTHER = np.uint64(0xA0761D6478BD642F)
_BLOCK = "struct<anchor: bigint, content: bigint, start: bigint, windows: bigint>"


def _lowest(values: np.ndarray, size: int) -> np.ndarray:
    """The minimum of every run of ``size`` values."""
    done = 1
    while done < size:
        step = min(done, size - done)
        values, done = np.minimum(values[:-step], values[step:]), done + step
    return values


def _digest(words: list[bytes]) -> str:
    return hashlib.sha256(b" ".join(words)).hexdigest()


def _parse(window: int):
    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts, blocks, count, digest = batch["text"].tolist(), [], [], []
            for part in slices(texts):
                words = read_words(texts[part], SPACED)
                for text, a, b in zip(texts[part], words.first[:-1], words.first[1:], strict=True):
                    count.append(b - a)
                    digest.append(_digest((text or "").encode("utf-8", "surrogatepass").split()))
                    blocks.append(_blocks(words.hash[a:b], window))
            yield pd.DataFrame({"id": batch["id"], "version": batch["version"], "n_words": count, "digest": digest, "blocks": blocks})

    return parse


def _blocks(words: np.ndarray, window: int) -> list[dict]:
    if len(words) < window:
        return []
    whole, gram = window_hashes(words, window), min(GRAM, window)
    reach = window - gram + 1
    anchor = _lowest(window_hashes(words, gram), reach)
    start = np.flatnonzero(np.concatenate([[True], anchor[1:] != anchor[:-1]]))
    # A text that repeats itself can keep its smallest run; the two outer
    # windows must cover a block, so long ones are cut.
    length = np.diff(np.append(start, len(anchor)))
    pieces = -(-length // reach)
    first = np.repeat(start, pieces) + reach * (np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces))
    windows = np.diff(np.append(first, len(anchor)))
    content = mix(whole[first] ^ mix(whole[first + windows - 1] + windows.astype(np.uint64)))
    columns = (signed(anchor[first]), signed(content), first, windows)
    return [dict(zip(("anchor", "content", "start", "windows"), row, strict=True)) for row in zip(*(c.tolist() for c in columns), strict=True)]


def _boundary_windows(window: int):
    def windows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for id_, version, text, marks in zip(batch["id"], batch["version"], batch["text"], batch["marks"], strict=True):
                open_ = [m for m in marks if not m["repeated"]]
                if open_:
                    words = read_words([text], SPACED).hash
                    at = np.concatenate([np.arange(m["start"], m["start"] + m["windows"]) for m in open_])
                    yield pd.DataFrame({
                        "id": id_, "version": version, "at": at,
                        "low": signed(window_hashes(words, window)[at]),
                        "high": signed(window_hashes(mix(words ^ _OTHER), window)[at]),
                    })

    return windows


def _rest(window: int):
    def rest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            removed, texts = [], []
            for text, marks, found in zip(batch["text"], batch["marks"], batch["found"], strict=True):
                words = text.encode("utf-8", "surrogatepass").split()
                step = np.zeros(len(words) + 1, dtype=np.int64)
                for m in marks:
                    if m["repeated"]:
                        step[m["start"]] += 1
                        step[m["start"] + m["windows"] + window - 1] -= 1
                for at in found if found is not None else ():
                    step[at] += 1
                    step[at + window] -= 1
                gone = np.cumsum(step[:-1]) > 0
                removed.append(int(gone.sum()))
                texts.append(b" ".join(w for w, g in zip(words, gone.tolist(), strict=True) if not g))
            yield pd.DataFrame({
                "id": batch["id"], "version": batch["version"], "removed": removed,
                "rest_digest": [hashlib.sha256(t).hexdigest() for t in texts],
                "rest": [t.decode("utf-8", "surrogatepass") for t in texts],
            })

    return rest


def repeated_passages(
    docs: DataFrame, key: str = "doc_id", text: str = "text", window: int = 50
) -> tuple[DataFrame, DataFrame]:
    """Find every run of ``window`` words that also starts in a document with a lower key.

    Returns two tables. The first has a row per document: (key, n_words,
    n_removed, kept_sha256), where the digest is that of the words left, joined
    by single spaces. The second holds (key, rest), the remaining text of the
    documents that lose words.

    ``key`` must be an integer. Documents with equal keys don't remove each
    other's passages; rows without a key or a text keep everything. Words are
    compared as they are, separated by ASCII white space.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col(key).cast("bigint").alias("id"), F.xxhash64(text).alias("version"), F.col(text).alias("text"))

    def stored(df: DataFrame, name: str) -> DataFrame:
        return save_and_reload(df, new_location(spark, name))

    parsed = stored(
        docs.mapInPandas(_parse(window), f"id bigint, version bigint, n_words bigint, digest string, blocks array<{_BLOCK}>"),
        "parsed-texts",
    )
    blocks = parsed.where("id IS NOT NULL").select("id", "version", F.inline("blocks"))
    held = stored(
        blocks.groupBy("anchor", "content").agg(F.min("id").alias("first"), F.max("id").alias("last")), "blocks"
    )
    # Anchors that stand in different blocks of different documents.
    split = held.groupBy("anchor").agg(F.count("*").alias("n"), F.min("first").alias("a"), F.max("last").alias("b")).where("n > 1 AND a < b")
    shared = held.join(split.select("anchor", F.lit(True).alias("split")), "anchor", "left").where("first < last OR split")
    shared = stored(shared.select("anchor", "content", "first", F.coalesce("split", F.lit(False)).alias("split")), "shared-blocks")
    marks = (
        blocks.join(shared, ["anchor", "content"])
        .where("id > first OR split")
        .groupBy("id", "version")
        .agg(F.collect_list(F.struct("start", "windows", (F.col("id") > F.col("first")).alias("repeated"))).alias("marks"))
    )
    touched = stored(docs.join(marks, ["id", "version"]).dropDuplicates(["id", "version"]), "texts-with-shared-blocks")

    windows = stored(
        touched.mapInPandas(_boundary_windows(window), "id bigint, version bigint, at bigint, low bigint, high bigint"),
        "boundary-windows",
    )
    firsts = windows.groupBy("low", "high").agg(F.min("id").alias("first"), F.max("id").alias("last")).where("first < last")
    firsts = stored(firsts.drop("last"), "first-windows")
    found = windows.join(firsts, ["low", "high"]).where("id > first").groupBy("id", "version").agg(F.collect_list("at").alias("found"))
    rest = stored(
        touched.join(found, ["id", "version"], "left")
        .mapInPandas(_rest(window), "id bigint, version bigint, removed bigint, rest_digest string, rest string")
        .where("removed > 0"),
        "remaining-texts",
    )
    result = parsed.drop("blocks").join(rest.drop("rest"), ["id", "version"], "left").select(
        F.col("id").alias(key), "n_words", F.coalesce("removed", F.lit(0)).cast("bigint").alias("n_removed"),
        F.coalesce("rest_digest", "digest").alias("kept_sha256"),
    )
    return result, rest.select(F.col("id").alias(key), "rest")
