"""The Merkle manifest against a plain recursive version, on made-up rows."""

from __future__ import annotations

from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

from tempora.llm import jobs, manifest

ROWS = "doc_id long, source string, lang string, n_chars long, text string"


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def record(*fields) -> str:
    return digest("".join("-" if f is None else f"{len(str(f).encode())}:{f}" for f in fields))


def climb(nodes: list[str]) -> tuple[str, list[str]]:
    """The root over ``nodes``, and each one's siblings joined, from below."""
    if len(nodes) == 1:
        return nodes[0], [""]
    runs = [nodes[i : i + 3] for i in range(0, len(nodes), 3)]
    root, above = climb([digest("".join(run)) for run in runs])
    own = ["".join(run[:i] + run[i + 1 :]) + up for run, up in zip(runs, above) for i in range(len(run))]
    return root, own


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    many = [(i, "large", "en", i, f"line {i}\nend") for i in range(1600)]
    few = [(i, f"s{i % 7}", None, None, "é" * (i % 3)) for i in range(2000, 2040)]
    odd = [(None, None, None, None, None), (5000, None, "en", 0, ""), (5001, "one", "en", 3, "a\nb"), (5001, "one", "en", 3, "a\nb")]
    return many + few + odd


def test_roots_and_proofs_match_a_recursive_version(spark, rows):
    groups: dict = {}
    for row in rows:
        groups.setdefault(row[1], []).append((row[0] is not None, row[0] or 0, record(*row)))
    names = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    trees = [climb([leaf for *_, leaf in sorted(groups[name])]) for name in names]
    root, tops = climb([subroot for subroot, _ in trees])
    expected = []
    for name, (subroot, proofs), top in zip(names, trees, tops, strict=True):
        expected += [(leaf, subroot, root, digest(proof + top)) for (*_, leaf), proof in zip(sorted(groups[name]), proofs, strict=True)]
    docs = spark.createDataFrame(rows, ROWS).withColumns({"received": F.expr("replace(text, '\n', '')"), "tree": F.lit("x")})
    found = jobs.verify_copies(docs.repartition(5)).collect()
    assert sorted((r.leaf, r.subroot, r.root, r.proof_sha256) for r in found) == sorted(expected)
    # Only rows that lost a line feed lead elsewhere.
    assert {r.doc_id for r in found if not r.verified} == {row[0] for row in rows if "\n" in (row[4] or "")}
    assert all((r.folded_root == root) == r.verified for r in found)


def test_tables_without_and_with_one_row(spark, rows):
    docs = spark.createDataFrame(rows[:1], ROWS).withColumn("received", F.col("text"))
    (only,) = jobs.verify_copies(docs).collect()
    assert only.leaf == only.subroot == only.root == only.folded_root and only.proof_sha256 == digest("")
    assert jobs.verify_copies(docs.limit(0)).count() == 0


def test_every_node_has_its_own_address():
    for levels in range(1, 8):
        places = [manifest.address(levels, depth, np.arange(3**depth)) for depth in range(levels)]
        assert sorted(np.concatenate(places).tolist()) == list(range((3**levels - 1) // 2))
    # The upper half of the levels comes first, then one whole subtree after another.
    assert manifest.address(4, 1, np.arange(3)).tolist() == [1, 2, 3]
    assert manifest.address(4, 3, np.arange(6)).tolist() == [5, 6, 7, 9, 10, 11]
