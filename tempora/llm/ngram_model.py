"""A word-pair language model in Elias-Fano coded tries, trained and queried in shards.

Texts are read once, in chunks of many documents. A chunk asks for each of its
distinct words and word pairs once, whatever their number of occurrences, and
its question also carries its own training counts. Each shard adds up the
counts, builds its part of the model and answers all chunks. So neither the
model nor the vocabulary has to fit into one task.

A chunk writes to a limited number of places. In a large corpus, each place
serves only a group of chunks: it adds up what they ask, passes that on to
places of its own, and hands the answers back. So the rows exchanged grow with
the chunks, times a few rounds, and not with chunks times shards.

The shards' levels can be stored, to score other texts later.

The probability of word w after u is (c(uw) + m * p(w)) / (c(u) + m), with
p(w) = (c(w) + 0.1) / (N + 0.1 * (V + 1)). How far pairs can be trusted differs
from text to text, as copies have seen all of theirs. So a text's probability is
the mean over several weights m, single words alone among them.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tempora.llm.words import SPACED_LOWER, mix, read_words, slices
from tempora.session import new_location
from tempora.sources.tables import save_and_reload, write_table

_END = np.uint64(0x2545F4914F6CDD1D)  # stands for the end of a text, and for what precedes its start
_WEIGHTS = (1, 4, 16, 64, 256, 1024, 4096, 16384)
_STEP = 16 / 65535  # of the stored log10 probabilities, from -16 to 0
_CHUNK = 12 << 20
_FAN_OUT = 128  # the most places that a chunk writes to
_QUESTION = "group bigint, place bigint, unit string, keys binary, counts binary"
_ANSWER = "unit string, place bigint, answer binary"
_SHARD = f"{_ANSWER}, words bigint, distinct bigint, level array<binary>"


class Monotone:
    """Increasing 64-bit values in Elias-Fano code.

    The lower bits of each value are packed; the upper bits are unary counts in
    a bit string. Both are plain bytes that numpy maps without a copy.
    """

    def __init__(self, values: np.ndarray):
        n = max(len(values), 1)
        top = int(values[-1]) if len(values) else 0
        self.size, self.bits = len(values), min(56, max(0, (top // n).bit_length() - 1))
        upper = (values >> np.uint64(self.bits)).astype(np.int64)
        unary = np.zeros(len(values) + (top >> self.bits) + 2, dtype=np.uint8)
        unary[upper + np.arange(len(values))] = 1
        self.upper = np.packbits(unary).tobytes()
        self.zeros = len(unary) - len(values)
        packed = np.zeros((len(values), self.bits), dtype=np.uint8)
        for b in range(self.bits):
            packed[:, b] = (values >> np.uint64(b)) & np.uint64(1)
        self.lower = np.packbits(packed.ravel(), bitorder="little").tobytes() + bytes(8)
        self._starts: np.ndarray | None = None

    def parts(self) -> list[bytes]:
        return [np.array([self.size, self.bits, self.zeros], dtype="<i8").tobytes(), self.lower, self.upper]

    @classmethod
    def mapped(cls, parts: Sequence[bytes]) -> Monotone:
        """The values that :meth:`parts` stored, read in place."""
        out = cls.__new__(cls)
        out.size, out.bits, out.zeros = np.frombuffer(parts[0], dtype="<i8").tolist()
        out.lower, out.upper, out._starts = parts[1], parts[2], None
        return out

    def _low(self, index: np.ndarray) -> np.ndarray:
        if not self.bits:
            return np.zeros(len(index), dtype=np.uint64)
        words = np.ndarray((len(self.lower) - 7,), "<u8", self.lower, strides=(1,))
        at = index * self.bits
        return (words[at >> 3] >> (at & 7).astype(np.uint64)) & np.uint64((1 << self.bits) - 1)

    def find(self, values: np.ndarray) -> np.ndarray:
        """The position of each value, or -1."""
        if self._starts is None:  # where each upper part begins
            unary = np.unpackbits(np.frombuffer(self.upper, dtype=np.uint8))
            gaps = np.flatnonzero(unary == 0)[: self.zeros]
            self._starts = np.concatenate([[0], gaps - np.arange(len(gaps))])
        upper = values >> np.uint64(self.bits)
        inside = upper < np.uint64(len(self._starts) - 1)
        upper = np.where(inside, upper, 0).astype(np.int64)
        low, high = self._starts[upper], np.where(inside, self._starts[upper + 1], 0)
        end, wanted = high.copy(), values & np.uint64((1 << self.bits) - 1)
        while (open_ := np.flatnonzero(low < high)).size:
            middle = (low[open_] + high[open_]) >> 1
            less = self._low(middle) < wanted[open_]
            low[open_[less]] = middle[less] + 1
            high[open_[~less]] = middle[~less]
        found = low < end
        found[found] = self._low(low[found]) == wanted[found]
        return np.where(found, low, -1)


class WordLevel:
    """Single words with their counts."""

    def __init__(self, words: np.ndarray, count: np.ndarray, total: int):
        self.words, self.counts = Monotone(words), count.astype("<i8").tobytes()

    def parts(self) -> list[bytes]:
        return [*self.words.parts(), self.counts]

    @classmethod
    def mapped(cls, parts: Sequence[bytes]) -> WordLevel:
        out = cls.__new__(cls)
        out.words, out.counts = Monotone.mapped(parts[:3]), parts[3]
        return out

    def lookup(self, words: np.ndarray) -> np.ndarray:
        """The count of each word; 0 if unseen."""
        at, out = self.words.find(words), np.zeros(len(words), dtype="<i8")
        out[at >= 0] = np.frombuffer(self.counts, dtype="<i8")[at[at >= 0]]
        return out


class PairTrie:
    """Contexts on the first level and their successors on the second.

    A successor is stored behind the number of its context, which keeps the
    whole level increasing; a query looks it up relative to that number. Its
    joint probability with the context is rounded to 16 bits of its logarithm.
    """

    def __init__(self, pairs: np.ndarray, count: np.ndarray, total: int):
        """``pairs`` are increasing, the context in the upper 32 bits; ``total`` is the number of training words."""
        context, number = np.unique(pairs >> np.uint64(32), return_inverse=True)
        self.contexts = Monotone(context)
        self.successors = Monotone(number.astype(np.uint64) << np.uint64(32) | pairs & np.uint64(0xFFFFFFFF))
        self.codes = np.clip(np.rint(-np.log10(count / total) / _STEP), 0, 65534).astype("<u2").tobytes()

    def parts(self) -> list[bytes]:
        return [*self.contexts.parts(), *self.successors.parts(), self.codes]

    @classmethod
    def mapped(cls, parts: Sequence[bytes]) -> PairTrie:
        out = cls.__new__(cls)
        out.contexts, out.successors, out.codes = Monotone.mapped(parts[:3]), Monotone.mapped(parts[3:6]), parts[6]
        return out

    def lookup(self, pairs: np.ndarray) -> np.ndarray:
        """The code of each pair; 65535 if unseen."""
        context = self.contexts.find(pairs >> np.uint64(32))
        known = np.flatnonzero(context >= 0)
        wanted = context[known].astype(np.uint64) << np.uint64(32) | pairs[known] & np.uint64(0xFFFFFFFF)
        at, out = self.successors.find(wanted), np.full(len(pairs), 65535, dtype="<u2")
        out[known[at >= 0]] = np.frombuffer(self.codes, dtype="<u2")[at[at >= 0]]
        return out


def _encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One row per chunk: its vocabulary, most frequent word first, and its texts as word numbers."""
    for batch in batches:
        texts = batch["text"].tolist()
        for part in slices(texts, _CHUNK):
            hashes, sizes = [], []
            for piece in slices(texts[part]):
                words = read_words(texts[part][piece], SPACED_LOWER)
                ends = words.first[1:]
                hashes.append(np.insert(words.hash, ends, _END))
                sizes.append(words.count() + 1)
            size = np.concatenate(sizes)
            vocabulary, number, count = np.unique(np.concatenate(hashes), return_inverse=True, return_counts=True)
            order = np.argsort(-count, kind="stable")
            rank = np.empty_like(order)
            rank[order] = np.arange(len(order))
            planes = rank[number].astype("<u4").view(np.uint8).reshape(-1, 4).T
            yield pd.DataFrame({
                "chunk": [uuid.uuid4().hex], "ids": [batch["id"].to_numpy()[part]], "held": [batch["held"].to_numpy()[part]],
                "sizes": [size], "vocabulary": [vocabulary[order].tobytes()], "numbers": [planes.tobytes()],
            })


def _tokens(row) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Vocabulary, word numbers, text sizes, and whether each word is in a training text."""
    planes = np.frombuffer(row.numbers, dtype=np.uint8).reshape(4, -1)
    number = np.ascontiguousarray(planes.T).view("<u4").ravel().astype(np.int64)
    size = np.asarray(row.sizes, dtype=np.int64)
    return np.frombuffer(row.vocabulary, dtype=np.uint64), number, size, np.repeat(~np.asarray(row.held, dtype=bool), size)


def _pairs(vocabulary: np.ndarray, number: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct word pairs, and the pair that each word forms with the one before."""
    code = vocabulary >> np.uint64(32)
    context = np.empty(len(number), dtype=np.uint64)
    context[1:] = code[number[:-1]]
    context[np.cumsum(size) - size] = _END >> np.uint64(32)
    return np.unique(context << np.uint64(32) | code[number], return_inverse=True)


@dataclass(frozen=True)
class _Route:
    """How questions about words, or about word pairs, find their shard."""

    pairs: bool
    fan: int  # places that each chunk or place writes to
    rounds: int

    def next_place(self, keys: np.ndarray, depth: int) -> np.ndarray:
        if self.pairs:  # a context's successors part, so a frequent one has no shard of its own
            keys = mix(keys) if depth else mix(keys >> np.uint64(32)) + (keys & np.uint64(7))
        return (keys // np.uint64(self.fan**depth) % np.uint64(self.fan)).astype(np.int64)

    def deal(self, unit: str, group: int, place: int, keys: np.ndarray, count: np.ndarray, depth: int) -> pd.DataFrame:
        """One question from ``unit`` to each next place that any of its keys belongs to."""
        to = self.next_place(keys, depth)
        order = np.argsort(to, kind="stable")
        ends = np.searchsorted(to[order], np.arange(self.fan + 1))
        parts = {s: order[a:b] for s, (a, b) in enumerate(zip(ends[:-1], ends[1:], strict=True)) if a < b}
        count = count.astype(_count_type(depth))
        return pd.DataFrame({
            "group": group, "place": [place * self.fan + s for s in parts], "unit": unit,
            "keys": [keys[p].tobytes() for p in parts.values()], "counts": [count[p].tobytes() for p in parts.values()],
        })

    def merge(self, keys: np.ndarray, depth: int, answers: list[tuple[int, bytes]]) -> np.ndarray:
        """The answers (place, values) of all next places, in the order of ``keys``."""
        order = np.argsort(self.next_place(keys, depth), kind="stable")
        found = np.concatenate([np.frombuffer(a, dtype="<u2" if self.pairs else "<i8") for _, a in sorted(answers)])
        out = np.empty_like(found)
        out[order] = found
        return out


def _count_type(depth: int) -> str:
    return "<i8" if depth else "<u4"  # one chunk's counts are small


def _asked(rows: pd.DataFrame) -> list[np.ndarray]:
    return [np.frombuffer(k, dtype=np.uint64) for k in rows["keys"]]


def _total_counts(rows: pd.DataFrame, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct keys that ``rows`` ask for, and the sum of the counts they bring."""
    keys, number = np.unique(np.concatenate(_asked(rows)), return_inverse=True)
    given = np.concatenate([np.frombuffer(c, dtype=_count_type(depth)) for c in rows["counts"]])
    return keys, np.bincount(number, given, len(keys)).astype(np.int64)


def _ask(route: _Route, groups: int):
    def ask(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                keys, number, size, training = _tokens(row)
                if route.pairs:
                    keys, number = _pairs(keys, number, size)
                count = np.bincount(number[training], minlength=len(keys))
                yield route.deal(row.chunk, int(row.chunk[:12], 16) % groups, 0, keys, count, 0)

    return ask


def _pass_on(route: _Route, depth: int):
    def pass_on(rows: pd.DataFrame) -> pd.DataFrame:
        group, place = int(rows["group"].iloc[0]), int(rows["place"].iloc[0])
        return route.deal(f"{group}-{place}", group // route.fan, place, *_total_counts(rows, depth - 1), depth)

    return pass_on


def _hand_back(route: _Route, depth: int):
    def hand_back(rows: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        asked = _asked(rows)
        keys, number = np.unique(np.concatenate(asked), return_inverse=True)
        found = route.merge(keys, depth, list(zip(answers["place"], answers["answer"], strict=True)))[number]
        parts = np.split(found, np.cumsum([len(a) for a in asked])[:-1])
        return pd.DataFrame({"unit": rows["unit"], "place": rows["place"], "answer": [p.tobytes() for p in parts]})

    return hand_back


def _build(route: _Route, total: int, keep: bool):
    """Build a shard's level from the counts in its questions, and answer them. With ``keep``, return the level too."""

    def build(rows: pd.DataFrame) -> pd.DataFrame:
        keys, count = _total_counts(rows, route.rounds - 1)
        seen = count > 0
        level = (PairTrie if route.pairs else WordLevel)(keys[seen], count[seen], total)
        out = pd.DataFrame({
            "unit": [*rows["unit"], None], "place": [*rows["place"], rows["place"].iloc[0]],
            "answer": [*(level.lookup(a).tobytes() for a in _asked(rows)), None], "words": 0, "distinct": 0,
            "level": [*[None] * len(rows), level.parts() if keep else None],
        })
        out.loc[len(rows), ["words", "distinct"]] = count.sum(), seen.sum()
        return out

    return build


def _consult(route: _Route):
    """Answer questions from a stored level."""

    def consult(rows: pd.DataFrame, stored: pd.DataFrame) -> pd.DataFrame:
        kind, none = PairTrie if route.pairs else WordLevel, np.zeros(0, dtype=np.uint64)
        level = kind.mapped(stored["level"].iloc[0]) if len(stored) and len(rows) else kind(none, none, 1)
        return pd.DataFrame({
            "unit": rows["unit"], "place": rows["place"], "answer": [level.lookup(a).tobytes() for a in _asked(rows)],
        })

    return consult


def _exchange(chunks: DataFrame, n: int, route: _Route, answer: Callable[[DataFrame], DataFrame]) -> tuple[DataFrame, DataFrame]:
    """What the shards return through ``answer``, and the answers (unit, place, answer) for each of the ``n`` chunks."""
    spark = chunks.sparkSession
    asked = [chunks.mapInPandas(_ask(route, -(-n // route.fan) or 1), _QUESTION)]
    for depth in range(1, route.rounds):
        asked[-1] = save_and_reload(asked[-1], new_location(spark, "questions"))
        asked.append(asked[-1].groupBy("group", "place").applyInPandas(_pass_on(route, depth), _QUESTION))
    shards = save_and_reload(answer(asked[-1]), new_location(spark, "answers"))
    found = shards.where("unit IS NOT NULL").select("unit", "place", "answer")
    for depth in range(route.rounds - 1, 0, -1):
        below = asked[depth - 1].withColumn("asker", F.concat_ws("-", "group", "place"))
        found = below.groupBy("asker").cogroup(found.groupBy("unit")).applyInPandas(_hand_back(route, depth), _ANSWER)
    return shards, found


def _given(answers) -> list[tuple[int, bytes]]:
    return [(a["place"], a["answer"]) for a in answers]


def _score(words: _Route, pair_route: _Route, total: int, distinct: int):
    def score(rows: pd.DataFrame) -> pd.DataFrame:
        out = []
        for row in rows.itertuples():
            vocabulary, number, size, _ = _tokens(row)
            count = words.merge(vocabulary, 0, _given(row.words))
            single = (count + 0.1) / (total + 0.1 * (distinct + 1))
            pairs, pair = _pairs(vocabulary, number, size)
            code = pair_route.merge(pairs, 0, _given(row.pairs))
            both = np.where(code == 65535, 0, np.rint(total * 10.0 ** (-_STEP * code.astype(float))))[pair]
            first = np.cumsum(size) - size
            before = np.empty(len(number), dtype=np.int64)
            before[1:] = count[number[:-1]]
            before[first] = count[np.flatnonzero(vocabulary == _END)[0]]
            p, known = single[number], count[number] > 0
            base = np.add.reduceat(np.log10(p), first)
            each = np.stack([base, *(np.add.reduceat(np.log10((both + m * p) / (before + m)), first) for m in _WEIGHTS)])
            top = each.max(axis=0)
            out.append(pd.DataFrame({
                "id": row.ids, "held": row.held, "n_tokens": size, "n_known": np.add.reduceat(known.astype(np.int64), first),
                "base": base, "score": top + np.log10((10.0 ** (each - top)).mean(axis=0)),
            }))
        return pd.concat(out)

    return score


def _chunks(docs: DataFrame, held_out: Column, key: str, text: str) -> tuple[DataFrame, int]:
    spark = docs.sparkSession
    encoded = docs.select(F.col(key).cast("bigint").alias("id"), held_out.alias("held"), F.col(text).alias("text")).mapInPandas(
        _encode,
        "chunk string, ids array<bigint>, held array<boolean>, sizes array<bigint>, vocabulary binary, numbers binary",
    )
    at = new_location(spark, "encoded-texts")
    write_table(encoded, at, options={"compression": "zstd"})
    chunks = spark.read.schema(encoded.schema).parquet(at)
    return chunks, chunks.count()


def _scored(chunks: DataFrame, words: DataFrame, pairs: DataFrame, routes: list[_Route], total: int, distinct: int, key: str) -> DataFrame:
    for name, given in (("words", words), ("pairs", pairs)):
        given = given.groupBy(F.col("unit").alias("chunk")).agg(F.collect_list(F.struct("place", "answer")).alias(name))
        chunks = chunks.join(given, "chunk")
    columns = "id bigint, held boolean, n_tokens bigint, n_known bigint, base double, score double"
    return chunks.groupBy("chunk").applyInPandas(_score(*routes, total, distinct), columns).select(
        F.col("id").alias(key), F.col("held").alias("held_out"), "n_tokens", "n_known",
        F.lit(total).cast("bigint").alias("train_tokens"), F.col("base").alias("base_score"), "score",
    )


def score_texts(
    docs: DataFrame, held_out: str, key: str = "doc_id", text: str = "text", save_to: str | None = None, fan_out: int = _FAN_OUT,
) -> DataFrame:
    """Score every text with a model of the texts for which the column ``held_out`` is false.

    Returns (key, held_out, n_tokens, n_known, train_tokens, base_score,
    score). Words are separated by ASCII white space, with A-Z lower-cased, and
    every text has one more token for its end; a missing text has only that.
    ``base_score`` is the log10 probability by single words, ``score`` that of
    the pair model. ``key`` must be an integer or NULL; repeated rows count as
    often as they occur. A NULL in ``held_out`` keeps a text out of training.

    ``save_to`` is a new folder for the model, which :func:`score_new_texts`
    reads. ``fan_out`` limits the rows that a chunk of texts exchanges per round.
    """
    spark = docs.sparkSession
    chunks, n = _chunks(docs, F.coalesce(held_out, F.lit(True)), key, text)
    rounds = 1
    while fan_out**rounds < n:
        rounds += 1
    fan = min(16, fan_out)
    while fan**rounds < n:
        fan += 1
    routes, total, distinct, found = [_Route(pairs, fan, rounds) for pairs in (False, True)], 0, 0, []
    for name, route in zip(("words", "pairs"), routes, strict=True):
        build = _build(route, max(total, 1), save_to is not None)
        shards, answers = _exchange(chunks, n, route, lambda asked, build=build: asked.groupBy("place").applyInPandas(build, _SHARD))
        if save_to:
            levels = shards.where("unit IS NULL").select("place", "level", "words", "distinct", F.lit(fan).alias("fan"), F.lit(rounds).alias("rounds"))
            write_table(levels, f"{save_to.rstrip('/')}/{name}")
        if not route.pairs:
            total, distinct = shards.agg(F.coalesce(F.sum("words"), F.lit(0)), F.coalesce(F.sum("distinct"), F.lit(0))).first()
        found.append(answers)
    return _scored(chunks, *found, routes, total, distinct, key)


def score_new_texts(docs: DataFrame, model: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Score texts with the model that :func:`score_texts` stored in the folder ``model``.

    Returns the columns of :func:`score_texts`; every text counts as held out.
    A model of no texts knows no word and gives all words the same probability.
    """
    spark = docs.sparkSession
    levels = [spark.read.parquet(f"{model.rstrip('/')}/{name}") for name in ("words", "pairs")]
    total, distinct, fan, rounds = levels[0].agg(
        *(F.coalesce(f, F.lit(d)) for f, d in ((F.sum("words"), 0), (F.sum("distinct"), 0), (F.max("fan"), 16), (F.max("rounds"), 1)))
    ).first()
    chunks, n = _chunks(docs, F.lit(True), key, text)
    # A shard serves about as many chunks as it was built from; more chunks read it again.
    copies = max(0, -(-n // fan) - 1) // fan ** (rounds - 1) + 1
    routes, found = [_Route(pairs, fan, rounds) for pairs in (False, True)], []
    for level, route in zip(levels, routes, strict=True):
        stored = level.select("place", "level", F.explode(F.expr(f"sequence(0L, {copies - 1}L)")).alias("group"))

        def answer(asked: DataFrame, stored: DataFrame = stored, route: _Route = route) -> DataFrame:
            return asked.groupBy("group", "place").cogroup(stored.groupBy("group", "place")).applyInPandas(_consult(route), _ANSWER)

        found.append(_exchange(chunks, n, route, answer)[1])
    return _scored(chunks, *found, routes, total, distinct, key)
