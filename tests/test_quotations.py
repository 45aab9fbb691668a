"""Quoted passages against a comparison of all stretches, on texts made up for the
test, and central nodes against a dense solution."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tomeworks.operators.centrality import central_nodes
from tomeworks.operators.quotations import quoted_passages


def plainly(docs, length):
    words = {d: text.lower().split() for d, _, text in docs}
    book = {d: b for d, b, _ in docs}
    out = []
    for d, own in words.items():
        held = {}
        for at in range(len(own) - length + 1):
            stretch = own[at : at + length]
            found = [o for o, w in words.items() if book[o] != book[d] and any(w[i : i + length] == stretch for i in range(len(w)))]
            if found:
                held[at] = min(found)
        covered = sorted({at + k for at in held for k in range(length)})
        starts = [p for p in covered if p - 1 not in covered]
        ends = [p for p in covered if p + 1 not in covered]
        out += [(d, s, e - s + 1, held[s]) for s, e in zip(starts, ends, strict=True)]
    return sorted(out)


@pytest.mark.parametrize("length", [1, 2, 5, 12])
def test_equals_a_comparison_of_all_stretches(spark, length):
    random.seed(length)
    pool = [" ".join(random.choices("abcdefgh", k=random.randint(3, 16))) for _ in range(12)]
    docs = [(f"d{i}", random.randint(1, 5), "\n ".join(random.choice(pool) if random.random() < 0.6 else f"x{i}{j}" for j in range(8))) for i in range(14)]
    docs += [("short", 9, "a"), ("none", 9, " "), ("same1", 7, "own words of one book twice " * 3), ("same2", 7, "own words of one book twice " * 3)]
    rows = spark.createDataFrame([*docs, ("loose", None, docs[0][2])], "doc_id string, book_id long, text string")
    assert sorted(map(tuple, quoted_passages(rows, F.lit("."), length).collect())) == plainly(docs, length)


def test_central_nodes(spark):
    made = np.random.default_rng(5)
    pairs = {(a, b): int(made.integers(1, 20)) for a in range(30) for b in range(a) if made.random() < 0.12}
    pairs |= {(40, 41): 3, (50, 51): 1, (51, 52): 1}  # parts of their own, one of them a path
    nodes = sorted({n for p in pairs for n in p})
    weights = np.zeros((len(nodes), len(nodes)))
    for (a, b), w in pairs.items():
        weights[nodes.index(a), nodes.index(b)] = weights[nodes.index(b), nodes.index(a)] = w
    want = np.linalg.solve(np.eye(len(nodes)) - 0.85 * (weights / weights.sum(1, keepdims=True)).T, np.full(len(nodes), 0.15 / len(nodes)))
    links = spark.createDataFrame([(str(a), str(b), w) for (a, b), w in pairs.items()], "a string, b string, weight long")
    got = {r.node: r.score for r in central_nodes(links).collect()}
    assert got.keys() == set(map(str, nodes)) and abs(sum(got.values()) - 1) < 1e-4
    assert all(abs(got[str(n)] / w - 1) < 0.0005 for n, w in zip(nodes, want, strict=True))
    assert central_nodes(links.limit(0)).count() == 0
