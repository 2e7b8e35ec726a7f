"""Words of a corpus that differ by one letter, and the usual form of each.

Two words that differ by one inserted, deleted or replaced letter share the
first or the last part of the longer one, up to the place where they differ.
So words meet under those parts, dealt into blocks of bounded size. Within a
block, an index keeps for each position and letter the set of words that have
it there, as bits. All words of the block then run through it letter by letter,
and a few operations on whole sets follow those without and with one error.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tempora.session import new_location
from tempora.sources.tables import save_and_reload

LETTERS = re.compile("[A-Za-zÀ-ÿ]+")
_LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(ord("A"), ord("Z") + 1)})
_COUNTS = pa.schema({"word": pa.string(), "n": pa.int64()})
# Distinct words that a task counts before it hands them on.
_HELD = 1 << 18


def count_words(docs: DataFrame, text: str = "text", min_length: int = 5, min_count: int = 3) -> DataFrame:
    """(word, n): runs of at least ``min_length`` Latin letters in all texts, with A-Z in lower case.

    Words that occur fewer than ``min_count`` times are left out. NULL texts have no words.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: Counter[str] = Counter()
        for value in (v for batch in batches for v in batch["text"]):
            total.update(LETTERS.findall((value.as_py() or "").translate(_LOWER)))
            if len(total) > _HELD:
                yield _counted(total, min_length)
                total.clear()
        yield _counted(total, min_length)

    words = docs.select(F.col(text).alias("text")).mapInArrow(count, "word string, n bigint")
    return words.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


def _counted(total: Counter[str], min_length: int) -> pa.RecordBatch:
    kept = [(w, n) for w, n in total.items() if len(w) >= min_length]
    return pa.RecordBatch.from_pydict({"word": [w for w, _ in kept], "n": [n for _, n in kept]}, schema=_COUNTS)


def _codes(words: list[str]) -> np.ndarray:
    """The letters of words of one length, a row each."""
    return np.frombuffer("".join(words).encode("utf-32-le"), dtype=np.uint32).reshape(len(words), -1)


def _bitset(flags: np.ndarray) -> np.ndarray:
    """Each row of truth values as 64-bit words."""
    packed = np.packbits(flags, axis=-1, bitorder="little")
    return np.pad(packed, [(0, 0), (0, -packed.shape[1] % 8)]).view(np.uint64)


class PositionIndex:
    """Bitsets over words of one length: which of them have a letter at a position."""

    def __init__(self, words: list[str]):
        self.count, self.codes = len(words), _codes(words)
        self.all = _bitset(np.ones((1, self.count), dtype=bool))

    def having(self, position: int, letters: np.ndarray) -> np.ndarray:
        """For each of ``letters``, the words that have it at ``position``."""
        known, which = np.unique(letters, return_inverse=True)
        return _bitset(self.codes[:, position] == known[:, None])[which]


def _pairs(found: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and member of every bit that is set."""
    row, at = np.nonzero(found)
    bits = np.unpackbits(found[row, at].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    which, bit = np.nonzero(bits)
    member = at[which] * 64 + bit
    return row[which][member < count], member[member < count]


def replaced(asked: list[str], words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of ``asked`` and equally long ``words`` with exactly one other letter."""
    index, letters = PositionIndex(words), _codes(asked)
    same = np.repeat(index.all, len(asked), axis=0)
    one = np.zeros_like(same)
    for i in range(letters.shape[1]):
        having = index.having(i, letters[:, i])
        one = one & having | same & ~having
        same &= having
    return _pairs(one, index.count)


def deleted(asked: list[str], words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of ``asked`` and ``words`` that lack exactly one of its letters."""
    index, letters = PositionIndex(words), _codes(asked)
    same = np.repeat(index.all, len(asked), axis=0)
    one = np.zeros_like(same)
    for i in range(letters.shape[1]):
        # After the missing letter, a word is one position behind.
        one = one & index.having(i - 1, letters[:, i]) | same if i else same.copy()
        if i < letters.shape[1] - 1:
            same &= index.having(i, letters[:, i])
    return _pairs(one, index.count)


def _search(rows: pa.Table) -> pa.Table:
    """Near words within a block, each pair in both directions; see :func:`near_words`."""
    words, n, asked, held, size = (rows[c].to_pylist() for c in ("word", "n", "asked", "held", "longest"))
    long = [i for i, w in enumerate(words) if len(w) == size[i]]
    queries = [i for i in long if asked[i]]
    pairs: list[tuple[int, int]] = []
    for members, search, back in (
        ([i for i in long if held[i]], replaced, False),
        ([i for i, w in enumerate(words) if len(w) < size[i] and held[i]], deleted, True),
    ):
        for first in range(0, len(queries) if members else 0, 1024):
            some = queries[first : first + 1024]
            a, b = search([words[i] for i in some], [words[i] for i in members])
            found = [(some[i], members[j]) for i, j in zip(a.tolist(), b.tolist(), strict=True)]
            pairs += found
            if back:
                pairs += [(j, i) for i, j in found]
    return pa.table({
        "word": pa.array([words[i] for i, _ in pairs], pa.string()), "near": pa.array([words[j] for _, j in pairs], pa.string()),
        "near_n": pa.array([n[j] for _, j in pairs], pa.int64()),
    })


def near_words(words: DataFrame, block_words: int = 4096) -> DataFrame:
    """(word, near, near_n) for all pairs of distinct ``words`` (word, n) that differ by one letter.

    A block holds about ``block_words`` words. A part that more words share is
    dealt out: each of its words is held in one block and asked in all of them.
    """
    spark, length = words.sparkSession, F.char_length("word")
    # A word meets those of its own length and shorter ones, and longer ones, under parts of the longer word's size.
    sized = words.withColumn("longest", F.explode(F.array(length, length + 1)))
    part = F.expr("longest div 2")
    shared = F.explode(F.array(F.concat(F.lit("<"), F.substring("word", F.lit(1), part)), F.concat(F.lit(">"), F.right("word", part))))
    placed = save_and_reload(sized.withColumn("part", shared), new_location(spark, "word-parts"))
    groups = placed.groupBy("longest", "part").agg(F.count("*").alias("size"))
    large = save_and_reload(
        groups.where(F.col("size") > block_words).select("longest", "part", F.ceil(F.col("size") / block_words).alias("deals")),
        new_location(spark, "large-parts"),
    )
    lengths = placed.groupBy("longest").agg(F.ceil(F.count("*") / block_words).alias("blocks"))
    mine = F.expr("pmod(xxhash64(word), coalesce(deals, 1))")
    dealt = placed.join(large, ["longest", "part"], "left").join(lengths, "longest").withColumn("mine", mine)
    everywhere = F.col("deals").isNotNull() & (length == F.col("longest"))
    dealt = dealt.withColumn("deal", F.explode(F.when(everywhere, F.expr("sequence(0L, deals - 1)")).otherwise(F.array("mine"))))
    block = F.when(F.col("deals").isNull(), F.pmod(F.xxhash64("part"), F.col("blocks")).cast("string")).otherwise(
        F.concat_ws(" ", "part", "deal"))
    blocks = dealt.withColumn("block", block).groupBy("longest", "block", "word").agg(
        F.first("n").alias("n"), F.lit(True).alias("asked"), F.max(F.col("deal") == F.col("mine")).alias("held"))
    return blocks.groupBy("longest", "block").applyInArrow(_search, "word string, near string, near_n bigint").distinct()


def group_spellings(words: DataFrame, dominance: int = 2, block_words: int = 4096) -> DataFrame:
    """(word, form, root, n, n_near, form_n): each word's usual spelling.

    ``words`` (word, n) are distinct and counted. A word's ``form`` is its most
    frequent near word, the first in code-point order among equals, if that
    occurs at least ``dominance`` times as often; otherwise it has none. Forms
    of forms lead to ``root``. ``dominance`` must exceed 1, so they end.
    """
    spark = words.sparkSession
    words = save_and_reload(words.select("word", "n"), new_location(spark, "vocabulary"))
    best = F.min(F.struct(-F.col("near_n"), "near")).alias("best")
    near = near_words(words, block_words).groupBy("word").agg(F.count("*").alias("n_near"), best)
    near = words.join(near, "word", "left").withColumn("form_n", -F.col("best.col1"))
    usual: Column = F.col("form_n") >= dominance * F.col("n")
    found = near.select(
        "word", F.when(usual, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("bigint").alias("n_near"),
        F.when(usual, F.col("form_n")).alias("form_n"),
    )
    found = save_and_reload(found, new_location(spark, "spelling-forms"))
    # Each round doubles the steps that a link spans.
    links = found.where("form IS NOT NULL").select("word", F.col("form").alias("root"))
    while True:
        onward = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        links = save_and_reload(
            links.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")),
            new_location(spark, "spelling-roots"),
        )
        if links.where("moved").isEmpty():
            break
        links = links.drop("moved")
    return found.join(links.select("word", "root"), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
