"""Spelling groups against a direct comparison of all words, on made-up words."""

from __future__ import annotations

import itertools
import random
import re
from collections import Counter

from tempora.llm import spelling


def one_apart(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(a) + 1 == len(b) and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def made_up() -> Counter:
    rng, words = random.Random(8), Counter()
    for _ in range(60):
        word = "".join(rng.choices("abé", k=rng.randint(5, 9)))
        words[word] += 2 ** rng.randint(2, 9)
        for _ in range(4):
            i = rng.randrange(len(word))
            words[word[:i] + rng.choice(["", "a", "bb", "ÿ"]) + word[i + 1 :]] += rng.randint(3, 40)
    words["x" * 3000] = words["x" * 2999 + "y"] = 3
    return words


def test_forms_match_a_direct_comparison(spark):
    words = made_up()
    near = {w: [] for w in words}
    for a, b in itertools.combinations(words, 2):
        if one_apart(a, b):
            near[a].append(b)
            near[b].append(a)
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda w: (-words[w], w), default=None)
        form[word] = best if best and words[best] >= 2 * words[word] else None
    root = {}
    for word in words:
        root[word] = word
        while form[root[word]]:
            root[word] = form[root[word]]
    expected = {(w, form[w], root[w], n, len(near[w]), words.get(form[w])) for w, n in words.items()}
    table = spark.createDataFrame(list(words.items()), "word string, n long")
    for block_words in (4096, 5):
        found = spelling.group_spellings(table, block_words=block_words).collect()
        assert len(found) == len(words) and {tuple(r) for r in found} == expected
    assert spelling.group_spellings(table.limit(0)).count() == 0


def test_counts_of_whole_texts(spark):
    texts = ["Grün grün GRÜN Straße straße\nSTRASSE", None, "", "ab-abcde_abcde9abcde", "word " * 30_000, "Éclair éclair", "x×y÷z " * 3]
    expected = Counter(w for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")))
    docs = spark.createDataFrame([(t, 1) for t in texts], "text string, word long")
    found = spelling.count_words(docs, min_length=4, min_count=2)
    assert {tuple(r) for r in found.collect()} == {(w, n) for w, n in expected.items() if len(w) >= 4 and n >= 2}
    assert spelling.count_words(docs.limit(0)).count() == 0
