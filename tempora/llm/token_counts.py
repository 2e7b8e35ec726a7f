"""Token counts of texts under a byte-pair vocabulary, without producing tokens."""

from __future__ import annotations

import re
from heapq import heapify, heappop, heappush

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

SPACE = "▁"
_LONGEST_KEPT, _MOST_KEPT = 48, 500_000


class PieceCounter:
    """Counts the pieces that byte-pair merging leaves of a text.

    ``ranks`` gives each vocabulary piece its merge order, lowest first. A
    character without a piece of its own counts once per UTF-8 byte.
    """

    def __init__(self, ranks: dict[str, int]):
        self.ranks = ranks
        # Texts can be cut where no piece continues: before spaces and at line feeds.
        spaced = all(SPACE not in p.lstrip(SPACE) and ("\n" not in p or len(p) == 1) for p in ranks)
        self.parts = re.compile(f"{SPACE}*[^{SPACE}\n]+|{SPACE}+|\n" if spaced else r"(?s:.+)")
        self.known: dict[str, int] = {}

    def __getstate__(self):
        return self.ranks

    def __setstate__(self, ranks):
        self.__init__(ranks)

    def count(self, text: str | None) -> int:
        """The number of tokens; 0 for a missing or empty text."""
        if not text:
            return 0
        total, known = 0, self.known
        for part in self.parts.findall(SPACE + text.replace(" ", SPACE)):
            n = known.get(part)
            if n is None:
                n = self._merge(part)
                if len(part) <= _LONGEST_KEPT:
                    if len(known) >= _MOST_KEPT:
                        known.clear()
                    known[part] = n
            total += n
        return total

    def _merge(self, text: str) -> int:
        """Merge the lowest-ranked adjacent pair, leftmost first, until none is left.

        The pairs wait in a heap, as rank and position in one integer. The
        symbols form a linked list, so a merge takes constant time beside the
        heap's. An entry whose pair has changed since is skipped.
        """
        rank, size = self.ranks.get, len(text)
        if size == 1:
            return 1 if text in self.ranks else len(text.encode("utf-8", "surrogatepass"))
        symbols: list[str] = list(text)
        after, before = list(range(1, size + 1)), list(range(-1, size - 1))
        heap = [r * size + i for i in range(size - 1) if (r := rank(text[i : i + 2])) is not None]
        heapify(heap)
        while heap:
            r, left = divmod(heappop(heap), size)
            right = after[left]
            if right == size or not symbols[left]:
                continue
            merged = symbols[left] + symbols[right]
            if rank(merged) != r:
                continue
            symbols[left], symbols[right] = merged, ""
            after[left] = following = after[right]
            if following < size:
                before[following] = left
                if (r := rank(merged + symbols[following])) is not None:
                    heappush(heap, r * size + left)
            if (previous := before[left]) >= 0 and (r := rank(symbols[previous] + merged)) is not None:
                heappush(heap, r * size + previous)
        return sum(1 if len(s) > 1 or s in self.ranks else len(s.encode("utf-8", "surrogatepass")) for s in symbols if s)


def load_pieces(path: str) -> PieceCounter:
    """Read a SentencePiece byte-pair model from ``path``.

    Only models that keep texts as they are apart from spaces, put a space in
    front and fall back to bytes are supported; others raise ``ValueError``.
    """
    from sentencepiece import sentencepiece_model_pb2

    model = sentencepiece_model_pb2.ModelProto()
    with open(path, "rb") as file:
        model.ParseFromString(file.read())
    form, trained = model.normalizer_spec, model.trainer_spec
    plain = not form.precompiled_charsmap and form.add_dummy_prefix and not form.remove_extra_whitespaces
    if not (plain and trained.model_type == trained.BPE and trained.byte_fallback):
        raise ValueError(f"{path} is not a byte-pair model with byte fallback over unchanged texts")
    pieces = [p for p in model.pieces if p.type == p.NORMAL]
    order = {score: i for i, score in enumerate(sorted({p.score for p in pieces}, reverse=True))}
    return PieceCounter({p.piece: order[p.score] for p in pieces})


def token_count(counter: PieceCounter, text: str | Column = "text") -> Column:
    """The number of tokens of each text; 0 for missing and empty texts."""

    @F.pandas_udf("bigint")
    def count(texts: pd.Series) -> pd.Series:
        return pd.Series([counter.count(t) for t in texts], index=texts.index, dtype="int64")

    return count(text)
