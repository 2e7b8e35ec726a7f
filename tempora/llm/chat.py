"""Recovering turns and roles from plain chat transcripts.

A hidden Markov model reads a transcript line by line. Its states say who
speaks and whether the line starts a turn; it sees each line's speaker marker,
length and question mark. The most likely path gives the turns, also where
markers are missing or misleading.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ROLES = ("system", "user", "assistant")

# Speaker names that transcripts use for each role, in lower case.
MARKERS = {
    "system": ("system", "instructions", "context"),
    "user": ("user", "human", "question", "q", "customer", "me", "instruction", "prompt"),
    "assistant": ("assistant", "ai", "bot", "answer", "a", "agent", "chatbot", "response", "model"),
}
_CLASS = {name: i + 1 for i, role in enumerate(ROLES) for name in MARKERS[role]}
_NAMES = "|".join(sorted(_CLASS, key=len, reverse=True))
# A header line such as "### Assistant", or a name with its closing sign before the turn's text.
_MARKER = re.compile(
    rf"\s*#+\s*({_NAMES})\s*$|\s*(?:[#*>\[(<|]+\s*)?({_NAMES})\s*(?:[\])>|*]*\s*:[*]*|[\])>|]+)\s*", re.IGNORECASE
)
_LENGTHS = (1, 40, 120, 300)
SIGNALS = (len(ROLES) + 1) * (len(_LENGTHS) + 1) * 2


def speaker(line: str) -> str | None:
    """The speaker name that a line's marker holds, in lower case."""
    marker = _MARKER.match(line)
    return (marker[1] or marker[2]).lower() if marker else None


def signal(line: str) -> int:
    """What the model sees of a line: marker, length class and closing question mark."""
    name = speaker(line)
    kind = _CLASS[name] if name else 0
    length = int(np.searchsorted(_LENGTHS, len(line.strip()), side="right"))
    return (kind * (len(_LENGTHS) + 1) + length) * 2 + line.rstrip().endswith("?")


@dataclass(frozen=True)
class RoleModel:
    """Log probabilities; state ``2 * role`` starts a turn and ``2 * role + 1`` continues it."""

    first: np.ndarray  # (states)
    step: np.ndarray  # (states, states)
    seen: np.ndarray  # (states, signals)

    def decode(self, signals: Sequence[int]) -> list[int]:
        """The most likely states, by the Viterbi algorithm; ties go to the lower state."""
        if not len(signals):
            return []
        score, back = self.first + self.seen[:, signals[0]], []
        for s in signals[1:]:
            reach = score[:, None] + self.step
            back.append(reach.argmax(axis=0))
            score = reach.max(axis=0) + self.seen[:, s]
        path = [int(score.argmax())]
        for pointers in reversed(back):
            path.append(int(pointers[path[-1]]))
        return path[::-1]

    def turns(self, transcript: str | None) -> list[tuple[str, str]]:
        """(role, text) of each turn, without markers; none for a missing or blank transcript.

        A transcript names each role in its usual way. Another of the role's
        names, such as "Answer:" where the others say "AI:", belongs to the text.
        """
        if not (transcript or "").strip():
            return []
        lines, out = transcript.split("\n"), []
        states = self.decode([signal(line) for line in lines])
        names = [speaker(line) if state % 2 == 0 else None for line, state in zip(lines, states, strict=True)]
        used = Counter((name, state // 2) for name, state in zip(names, states, strict=True) if name and _CLASS[name] == state // 2 + 1)
        most = {role: max(n for (_, r), n in used.items() if r == role) for _, role in used}
        for line, state, name in zip(lines, states, names, strict=True):
            if state % 2 == 0:
                usual = name is not None and used[name, state // 2] == most.get(state // 2)
                out.append((ROLES[state // 2], [_MARKER.sub("", line, count=1) if usual else line]))
            else:
                out[-1][1].append(line)
        return [(role, "\n".join(text).strip()) for role, text in out]


def _line_counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        counts = np.zeros((2 * len(ROLES), SIGNALS), dtype=np.int64)
        for role, text in zip(batch["role"], batch["text"], strict=True):
            for i, line in enumerate((text or "").split("\n")):
                counts[2 * ROLES.index(role) + (i > 0), signal(line)] += 1
        state, seen = np.nonzero(counts)
        yield pd.DataFrame({"state": state, "signal": seen, "n": counts[state, seen]})


def train_roles(turns: DataFrame, chat: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> RoleModel:
    """Fit the model to turns whose roles are known, with texts as transcripts show them.

    All turns count; only the sums reach the Spark driver. Turns with another
    role than :data:`ROLES` are left out. Every probability is smoothed, so the
    model also works without any turns.
    """
    turns = turns.where(F.col(role).isin(*ROLES)).select(
        F.col(chat).alias("chat"), F.col(turn).alias("turn"), F.col(role).alias("role"), F.col(text).alias("text")
    )
    seen = np.ones((2 * len(ROLES), SIGNALS)) * 0.1
    counted = turns.select("role", "text").mapInPandas(_line_counts, "state int, signal int, n bigint")
    for row in counted.groupBy("state", "signal").agg(F.sum("n").alias("n")).collect():
        seen[row.state, row.signal] += row.n
    before = F.lag("role").over(Window.partitionBy("chat").orderBy("turn", "role", "text"))
    follow = np.ones((len(ROLES) + 1, len(ROLES))) * 0.1
    for row in turns.select("role", before.alias("before")).groupBy("role", "before").count().collect():
        follow[ROLES.index(row.before) if row.before else len(ROLES), ROLES.index(row.role)] += row["count"]
    starts, others = seen[0::2].sum(axis=1), seen[1::2].sum(axis=1)
    goes_on = others / (starts + others)  # a turn's lines end as often as turns start
    follow /= follow.sum(axis=1, keepdims=True)
    step, first = np.zeros((len(seen), len(seen))), np.zeros(len(seen))
    first[0::2] = follow[-1]
    for state in range(len(seen)):
        step[state, 0::2] = (1 - goes_on[state // 2]) * follow[state // 2]
        step[state, state // 2 * 2 + 1] = goes_on[state // 2]
    with np.errstate(divide="ignore"):
        return RoleModel(np.log(first), np.log(step), np.log(seen / seen.sum(axis=1, keepdims=True)))


def parse_chat(model: RoleModel, transcript: str | Column = "text") -> Column:
    """The turns of each transcript, as an array of (role, text)."""

    @F.pandas_udf("array<struct<role: string, text: string>>")
    def parse(texts: pd.Series) -> pd.Series:
        found = [[{"role": r, "text": t} for r, t in model.turns(x)] for x in texts]
        return pd.Series(found, index=texts.index, dtype=object)

    return parse(transcript)


def render_chat(turns: str | Column) -> Column:
    """The canonical text of parsed turns: a role line, the text and an end line for each."""
    turns = F.col(turns) if isinstance(turns, str) else turns
    return F.array_join(
        F.transform(turns, lambda t: F.concat(F.lit("<|"), t["role"], F.lit("|>\n"), t["text"], F.lit("\n<|end|>\n"))), ""
    )


def format_chats(chats: DataFrame, model: RoleModel, transcript: str = "text", turns: str = "turns", rendered: str = "rendered") -> DataFrame:
    """``chats`` with the columns ``turns`` and ``rendered``; columns of these names are replaced."""
    return chats.withColumn(turns, parse_chat(model, transcript)).withColumn(rendered, render_chat(turns))
