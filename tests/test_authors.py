"""The closest author against a plain version, on word counts made up for the test."""

import random
from collections import Counter
from statistics import mean, pstdev

from tomeworks.plans import authors
from tomeworks.plans.authors import closest_authors


def plainly(counts, books, markers):
    out = {}
    for lang in {b[1] for b in books if b[1]}:
        own = {b: author for b, at, author in books if at == lang and b in counts}
        totals = sum((counts[b] for b in own), Counter())
        common = sorted(totals, key=lambda t: (-totals[t], t))[:markers]
        pooled = {}
        for b, author in own.items():
            if author is not None:
                pooled[author] = pooled.get(author, Counter()) + counts[b]
        shares = {a: [c[t] / c.total() for t in common] for a, c in pooled.items()}
        spread = [pstdev(x) if len(set(x)) > 1 else 0 for x in zip(*shares.values())]
        for b in (b for b, author in own.items() if author is None):
            mine = [counts[b][t] / counts[b].total() for t in common]
            deltas = [(round(mean(abs(x - y) / s for x, y, s in zip(mine, theirs, spread) if s), 6), a) for a, theirs in shares.items() if any(spread)]
            if deltas:
                out[b] = min(deltas)
    return out


def test_closest_authors(spark):
    random.seed(6)
    books = [(b, random.choice(["en", "de", None]), random.choice(["Ann", "Ann ", "Bo", "Cy", None, None])) for b in range(40)]
    books += [(90, "fr", None), (91, "fr", "Solo"), (92, "en", None)]
    counts = {b: Counter(random.choices("abcdefghijkl", k=200)) for b, *_ in books if b != 92}
    rows = spark.createDataFrame([(b, t, n) for b, c in counts.items() for t, n in c.items()], "book_id long, term string, n long")
    found = closest_authors(rows, spark.createDataFrame(books, "book_id long, lang string, author_alias string"), 8).collect()
    want = plainly(counts, books, 8)
    assert {r.book_id: r.author_alias for r in found} == {b: a for b, (_, a) in want.items()}
    assert all(abs(r.delta - want[r.book_id][0]) < 2e-6 for r in found)


def test_authors_in_several_blocks(spark, monkeypatch):
    """The closest author is found across blocks, without a row for each marker of a pair."""
    monkeypatch.setattr(authors, "BLOCK", 5)
    random.seed(8)
    books = [(b, "en", None if b % 3 else f"A{b % 36:02d}") for b in range(60)]
    counts = {b: Counter(random.choices("abcdefgh", k=90)) for b, *_ in books}
    counts[3] = counts[39] = counts[6] = counts[42] = counts[1]  # two authors just like book 1
    rows = spark.createDataFrame([(b, t, n) for b, c in counts.items() for t, n in c.items()], "book_id long, term string, n long")
    found = closest_authors(rows, spark.createDataFrame(books, "book_id long, lang string, author_alias string"), 6)
    want = plainly(counts, books, 6)
    assert want[1] == (0, "A03")
    assert {r.book_id: r.author_alias for r in found.collect()} == {b: a for b, (_, a) in want.items()}
    assert "Join" not in found._jdf.queryExecution().executedPlan().toString()
