"""License scans against a direct search, on made-up texts."""

from __future__ import annotations

import random
import re

from tempora.llm import jobs, licenses

NOTICE = "you may not use this file except in compliance with the License"


def words(text: str | None) -> list[str]:
    lower = re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def test_phrases_match_a_direct_search(spark):
    rng = random.Random(3)
    parts = ["under the MIT", "license", "License.", "Apache License,", "Version 2.0", "CC", "by", "BY-NC", "cc-by-nc", "é", "of\nthe", "MIT"]
    rows = [(i, " ".join(rng.choices(parts, k=rng.randint(1, 60)))) for i in range(300)]
    rows += [(1, rows[0][1]), (2, None), (None, "Under the MIT license"), (3, ""), (4, "CC BY-NC " * 20_000), (5, "Ünder the MIT license")]
    expected = []
    for i, text in rows:
        ws = words(text)
        places = [(k, label) for p, label in licenses.PHRASES.items() for k in range(len(ws)) if ws[k : k + len(words(p))] == words(p)]
        first = [k for k, _ in places]
        expected.append((i, len(ws), len(places), min(first, default=None), max(first, default=None), ",".join(sorted({x for _, x in places}))))
    folder = f"{spark.sparkContext.getCheckpointDir()}/license-texts"
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{folder}/documents.parquet")
    found = jobs.license_notices(spark, folder).collect()
    assert sorted(map(str, (tuple(r)[:6] for r in found))) == sorted(map(str, expected))
    for r in found:
        assert set(r.base_labels.split(",")) <= {*r.labels.split(","), ""} and (r.score == 1) == (r.n_base > 0)


def test_changed_notices_are_found(spark):
    few = NOTICE.replace("this file", "these source files").upper()
    many = "you may use this file, in compliance with nothing"
    rows = [(1, f"a b c {NOTICE} d"), (2, f"x {few} y"), (3, many), (4, " ".join(NOTICE.split()[::-1])), (5, f"{NOTICE} and {few}")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "'old' AS found")
    found = {r.doc_id: r.found for r in licenses.find_licenses(docs).collect()}
    assert [(f.label, f.phrase, f.first, f.similarity) for f in found[1]] == [("apache-2", False, 3, 1.0)]
    assert [f.label for f in found[2]] == ["apache-2"] and 0.8 <= found[2][0].similarity < 1
    assert found[3] == found[4] == [] and len(found[5]) == 2
    assert licenses.find_licenses(docs.limit(0)).count() == 0


def test_common_length_matches_the_usual_table():
    rng = random.Random(5)
    for _ in range(300):
        a, b = (rng.choices(range(4), k=rng.randint(0, 12)) for _ in "ab")
        table = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                table[i + 1][j + 1] = table[i][j] + 1 if x == y else max(table[i][j + 1], table[i + 1][j])
        assert licenses.common_length(a, b) == table[-1][-1]
