"""Finding and removing benchmark items in training texts.

The benchmark's items go into one generalised suffix automaton over words.
Each document streams through it, so the longest match ending at every word is
known in one pass, whatever the number of items.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tempora.llm.words import ALPHANUMERIC_LOWER, read_words, slices
from tempora.session import new_location
from tempora.sources.tables import save_and_reload

OVERLAP = "struct<n_words: bigint, n_hit: bigint, spans: array<struct<first: bigint, last: bigint>>, items: array<string>>"


class ItemAutomaton:
    """A suffix automaton of all items' word sequences.

    ``window`` words in a row that an item holds count as a hit; an item with
    fewer words must occur whole.
    """

    def __init__(self, items: Iterable[tuple[str | None, str | None]], window: int):
        items = list(items)
        words = read_words([text for _, text in items], ALPHANUMERIC_LOWER)
        self.window = window
        # Windows belong to an item's place in this list, as ids can repeat or be missing.
        self.names = [name for name, _ in items]
        self.vocabulary, ids = np.unique(words.hash, return_inverse=True)
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        texts = [ids[a:b].tolist() for a, b in zip(words.first[:-1], words.first[1:], strict=True)]
        for text in texts:
            last = 0
            for word in text:
                last = self._extend(last, word)
        # The state that holds an item's window, or its whole text if shorter.
        found: dict[int, dict[int, int]] = defaultdict(dict)
        for item, text in enumerate(texts):
            size, state = min(window, len(text)), 0
            for i, word in enumerate(text, 1):
                state = self.next[state][word]
                if i >= size:
                    found[self._holder(state, size)][item] = size
        self.shortest = min((min(window, len(t)) for t in texts if t), default=window)
        # Per state, the windows that end where it ends: its own and its suffixes'.
        self.found: list[dict[int, int]] = [{} for _ in self.next]
        for state in sorted(range(1, len(self.next)), key=self.length.__getitem__):
            inherited, own = self.found[self.link[state]], found.get(state)
            self.found[state] = inherited | own if own else inherited

    def _extend(self, last: int, word: int) -> int:
        """Append ``word`` to the text that ends in ``last``; return its new end."""
        known = self.next[last].get(word)
        if known is not None:
            return known if self.length[known] == self.length[last] + 1 else self._split(last, word, known)
        new = self._state(self.length[last] + 1, {}, 0)
        while last >= 0 and word not in self.next[last]:
            self.next[last][word] = new
            last = self.link[last]
        if last >= 0:
            known = self.next[last][word]
            fits = self.length[known] == self.length[last] + 1
            self.link[new] = known if fits else self._split(last, word, known)
        return new

    def _split(self, last: int, word: int, known: int) -> int:
        """Give the shorter texts of ``known`` a state of their own."""
        short = self._state(self.length[last] + 1, dict(self.next[known]), self.link[known])
        self.link[known] = short
        while last >= 0 and self.next[last].get(word) == known:
            self.next[last][word] = short
            last = self.link[last]
        return short

    def _state(self, length: int, following: dict[int, int], link: int) -> int:
        self.next.append(following)
        self.link.append(link)
        self.length.append(length)
        return len(self.next) - 1

    def _holder(self, state: int, size: int) -> int:
        while self.length[self.link[state]] >= size:
            state = self.link[state]
        return state

    def scan(self, ids: Sequence[int], first: int, hit: np.ndarray, items: set[str | None]) -> None:
        """Mark the words of ``ids`` that items cover, from position ``first`` of ``hit`` on."""
        state = length = 0
        for end, word in enumerate(ids, first + 1):
            while state and word not in self.next[state]:
                state = self.link[state]
                length = self.length[state]
            state = self.next[state].get(word, 0)
            length = length + 1 if state else 0
            if length >= self.shortest and self.found[state]:
                covered = 0
                for item, size in self.found[state].items():
                    if size <= length:
                        items.add(self.names[item])
                        covered = max(covered, size)
                hit[end - covered : end] = True

    def overlaps(self, texts: Sequence[str | None], before: Sequence[dict | None]) -> list[tuple]:
        """An ``OVERLAP`` per text, joined with the one found ``before``."""
        out = []
        for part in slices(texts):
            words = read_words(texts[part], ALPHANUMERIC_LOWER)
            at = np.searchsorted(self.vocabulary, words.hash)
            at[at == len(self.vocabulary)] = 0
            known = self.vocabulary[at] == words.hash if len(self.vocabulary) else np.zeros(len(at), dtype=bool)
            for a, b, old in zip(words.first[:-1], words.first[1:], before[part], strict=True):
                hit, items = np.zeros(b - a, dtype=bool), set()
                if old is not None:
                    items.update(old["items"])
                    for span in old["spans"]:
                        hit[span["first"] : span["last"] + 1] = True
                # Only runs of words that items hold can match.
                for first, last in _runs(known[a:b]):
                    if last - first + 1 >= self.shortest:
                        self.scan(at[a + first : a + last + 1].tolist(), first, hit, items)
                out.append((b - a, int(hit.sum()), _runs(hit), sorted(i for i in items if i is not None)))
        return out


def _runs(flags: np.ndarray) -> list[tuple[int, int]]:
    """First and last position of each run of true values."""
    step = np.diff(np.concatenate([[0], flags.astype(np.int8), [0]]))
    return list(zip(np.flatnonzero(step == 1).tolist(), (np.flatnonzero(step == -1) - 1).tolist(), strict=True))


def _rest(text: str | None, spans: list[tuple[int, int]]) -> str | None:
    """``text`` without the words in ``spans``; None if nothing goes."""
    if not spans:
        return None
    words = read_words([text], ALPHANUMERIC_LOWER)
    left, kept = 0, []
    for first, last in spans:
        kept.append(words.data[left : words.start[first]])
        left = words.end[last]
    return b"".join([*kept, words.data[left:-1]]).decode("utf-8", "surrogatepass")


def _find(automaton: ItemAutomaton, before: bool, rest: bool):
    schema = OVERLAP[:-1] + ", rest: string>" if rest else OVERLAP

    def overlaps(text: pd.Series, old: Sequence[dict | None]) -> pd.DataFrame:
        found = automaton.overlaps(text.tolist(), old)
        spans = [[{"first": a, "last": b} for a, b in x[2]] for x in found]
        out = pd.DataFrame({"n_words": [x[0] for x in found], "n_hit": [x[1] for x in found], "spans": spans, "items": [x[3] for x in found]})
        if rest:
            out["rest"] = pd.Series([_rest(t, x[2]) for t, x in zip(text, found, strict=True)], dtype=object)
        return out

    # Marked so that a later filter does not make Spark run the search twice.
    if before:
        def more(text: pd.Series, old: pd.DataFrame) -> pd.DataFrame:
            return overlaps(text, old.to_dict("records"))

        more.__annotations__ = {"text": pd.Series, "old": pd.DataFrame, "return": pd.DataFrame}
        return F.pandas_udf(more, schema).asNondeterministic()

    def first(text: pd.Series) -> pd.DataFrame:
        return overlaps(text, [None] * len(text))

    first.__annotations__ = {"text": pd.Series, "return": pd.DataFrame}
    return F.pandas_udf(first, schema).asNondeterministic()


def find_items(
    docs: DataFrame, items: DataFrame, text: str = "text", item: str = "item_id", item_text: str = "text",
    window: int = 10, overlap: str = "overlap", block_bytes: int = 4 << 20, rest: bool = False,
) -> DataFrame:
    """``docs`` with the column ``overlap``: which words benchmark items cover, and by which items.

    Words are runs of digits, letters and non-ASCII characters, with A-Z
    lower-cased. ``spans`` are positions in that word list. Missing texts have
    no words, and items without words match nothing. Items that share an id are
    searched on their own and listed once. An item without an id still marks
    words but is not listed. With ``rest``, a further field holds the
    text without the covered words where there are any. A column already named
    ``overlap`` is replaced.

    The items travel to every task, so they are taken in blocks of about
    ``block_bytes``; a block's automaton needs about a hundred times that in
    memory. One block needs one pass over ``docs``; with several, each pass
    writes its result to the shared folder for the next.
    """
    items = items.select(F.col(item).cast("string").alias("id"), F.col(item_text).alias("text"))
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, -(-size // block_bytes))
    for block in range(blocks):
        mine = items.where(F.pmod(F.xxhash64("id", "text"), F.lit(blocks)) == block)
        automaton = ItemAutomaton([tuple(r) for r in mine.collect()], window)
        columns = [text, overlap] if block else [text]
        docs = docs.withColumn(overlap, _find(automaton, bool(block), rest and block == blocks - 1)(*columns))
        if block < blocks - 1:
            docs = save_and_reload(docs, new_location(docs.sparkSession, "overlaps"))
    return docs


def remove_items(
    docs: DataFrame, items: DataFrame, text: str = "text", max_coverage: float = 0.5, **options
) -> DataFrame:
    """``docs`` without benchmark passages.

    A document that items cover by more than ``max_coverage`` of its words
    goes; from the others only the covered spans go. Documents without a hit
    stay as they are. ``options`` are those of :func:`find_items`.
    """
    found = find_items(docs, items, text=text, overlap="_overlap", rest=True, **options)
    kept = found.where(F.col("_overlap.n_hit") <= max_coverage * F.col("_overlap.n_words"))
    return kept.withColumn(text, F.coalesce("_overlap.rest", text)).drop("_overlap")
