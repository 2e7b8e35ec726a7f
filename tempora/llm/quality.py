"""A document quality classifier: boosted trees over text statistics."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from tempora.llm import boosting
from tempora.llm.words import SPACED, read_words, slices, window_hashes

# Byte classes whose share of a text is a feature.
_CLASSES = (
    range(0x41, 0x5B),  # A-Z
    range(0x30, 0x3A),  # 0-9
    b".,;:",
    b"!?",
    b"#*$%&|<>@/\\=+_~^{}[]",
    range(0x80, 0x100),
)


def text_statistics(texts: Sequence[str | None]) -> np.ndarray:
    """One row of features per text; a missing or empty text has only zeros."""
    return np.concatenate([_statistics(texts[s]) for s in slices(texts)] or [np.zeros((0, 16))])


def _sums(values: np.ndarray, cuts: np.ndarray) -> np.ndarray:
    """The sum of ``values`` between consecutive ``cuts``."""
    total = np.zeros(len(values) + 1, dtype=np.int64)
    np.cumsum(values, out=total[1:])
    return np.diff(total[np.minimum(cuts, len(values))])


def _repeated(hashes: np.ndarray, group: np.ndarray, texts: int) -> np.ndarray:
    """Per text, how many values equal another value of the same text."""
    order = np.lexsort((hashes, group))
    h, g = hashes[order], group[order]
    same = (h[1:] == h[:-1]) & (g[1:] == g[:-1])
    twin = np.zeros(len(h), dtype=bool)
    twin[1:] |= same
    twin[:-1] |= same
    return np.bincount(g[twin], minlength=texts)


def _statistics(texts: Sequence[str | None]) -> np.ndarray:
    words = read_words(texts, SPACED)
    buf, count = np.frombuffer(words.data, dtype=np.uint8), words.count()
    size, length = np.diff(words.offset) - 1, words.end - words.start
    n, m = np.maximum(count, 1), np.maximum(size, 1)
    group = np.repeat(np.arange(len(texts)), count)
    out = [np.log1p(count), np.log1p(size) - np.log1p(count)]
    for kind in _CLASSES:
        table = np.zeros(256, dtype=np.uint8)
        table[list(kind)] = 1
        out.append(_sums(table[buf], words.offset) / m)
    last, inner = buf[words.end - 1], np.arange(len(group))
    letter = np.zeros(256, dtype=bool)
    letter[[*range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True
    head = words.first[:-1][group] == inner
    previous = np.concatenate([words.hash[:1], words.hash[:-1]])
    for flag in (
        ~letter[last],  # words that end in a sign
        length == 1,
        length > 14,
        (words.hash == previous) & ~head,  # a word right after itself
    ):
        out.append(_sums(flag, words.first) / n)
    out.append(_repeated(words.hash, group, len(texts)) / n)
    triples = window_hashes(words.hash, 3)
    whole = group[: len(triples)] == group[len(group) - len(triples) :]
    out.append(_repeated(triples[whole], group[: len(triples)][whole], len(texts)) / n)
    out.append(_sums(length**2, words.first) / n - (_sums(length, words.first) / n) ** 2)
    out.append(_sums(buf == 0x0A, words.offset) / n)
    stats = np.stack(out, axis=1).astype(np.float64)
    stats[count == 0] = 0
    return stats


@F.pandas_udf(ArrayType(DoubleType()))
def _statistics_udf(text: pd.Series) -> pd.Series:
    return pd.Series(list(text_statistics(text.tolist())), index=text.index)


def train_quality(
    docs: DataFrame, labels: DataFrame, label: str = "quality", key: str = "doc_id",
    text: str = "text", sample_rows: int = 20_000,
) -> boosting.Trees:
    """Fit the classifier to the labelled documents.

    At most ``sample_rows`` labels are used, those with the lowest hash of
    their key; only these documents' statistics reach the Spark driver. Labels
    that are NULL or have no document are left out.
    """
    sample = (
        labels.where(F.col(label).isNotNull() & F.col(key).isNotNull())
        .select(F.col(key).alias("_key"), F.col(label).cast("int").alias("_label"))
        .orderBy(F.xxhash64("_key"), "_key", "_label")
        .limit(sample_rows)
    )
    rows = (
        docs.select(F.col(key).alias("_key"), F.col(text).alias("_text"))
        .join(F.broadcast(sample), "_key")
        .select("_key", "_label", _statistics_udf("_text").alias("x"))
        .toPandas()
        .sort_values(["_key", "_label"], kind="stable")
    )
    x = np.array(rows["x"].tolist(), dtype=np.float64).reshape(len(rows), -1 if len(rows) else 1)
    return boosting.fit(x, rows["_label"].to_numpy(dtype=np.float64))


def quality_score(model: boosting.Trees, text: str | Column = "text") -> Column:
    """The probability, from 0 to 1, that a text is of good quality.

    Missing and empty texts get the score of a text without words.
    """

    @F.pandas_udf(DoubleType())
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(model.predict(text_statistics(texts.tolist())), index=texts.index)

    return score(text)


def score_quality(docs: DataFrame, model: boosting.Trees, text: str = "text", score: str = "score") -> DataFrame:
    """``docs`` with the column ``score``; a column that already has this name is replaced."""
    return docs.withColumn(score, quality_score(model, text))
