"""Spelling suggestions, excerpts and phrases against plain Python versions."""

import math
from collections import Counter

from pyspark.sql import functions as F

from tomeworks.operators import excerpts
from tomeworks.operators.excerpts import best_passages
from tomeworks.operators.phrases import neighbour_counts, phrase_scores
from tomeworks.operators.spelling import nearest_words
from tomeworks.plans.core import document_frequencies


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def nearest(term, vocabulary):
    near = [(edits(term, w), -df, w) for w, df in vocabulary.items() if abs(len(w) - len(term)) <= 2]
    near = [n for n in near if n[0] <= 2 and 2 * n[0] < len(term)]
    return (min(near)[2], min(near)[0], -min(near)[1]) if near else None


def test_nearest_words_equal_a_search_of_all(spark):
    # Words made up for the test: accents, code points beyond 16 bits, one
    # letter, edits at both ends of long words, ties in distance and df.
    words = ["haus", "maus", "laus", "été", "eté", "a", "ab", "abc", "😀bcde", "book-binder's", "b" * 300, "abcdefghijklmnop", "o'er", "tale", "late"]
    vocabulary = {w: 1 + k % 3 for k, w in enumerate(words)}
    asked = ["xaus", "ausm", "étés", "b", "ac", "adc", "😀bxde", "bcde", "bookbinders", "b" * 298 + "c", "abcdefghijklmnxy", "xxabcdefghijklmnop", "zzzz", "talle", "aelt", "hasu"]
    found = nearest_words(spark.createDataFrame([(a,) for a in asked], "term string"), spark.createDataFrame(list(vocabulary.items()), "term string, df long"))
    assert {r.term: tuple(r)[1:] for r in found.collect()} == {a: n for a in asked if (n := nearest(a, vocabulary))}


def test_best_passages(spark):
    far = " ".join(f"w{i}" for i in range(40))
    docs = {"ends": "Cat, dog", "tie": f"Cat {far} CAT. {far} cat", "better": f"cat {far} (dog  said　the\ncat; {far}", "edge": f"dog {' '.join(['x'] * 18)} cat", "off": f"dog {' '.join(['x'] * 19)} cat"}
    wanted = [(["cat", "dog"], d) for d in docs] + [(["cat"], "better"), (["bird"], "tie")]
    found = best_passages(spark.createDataFrame(list(docs.items()), "doc_id string, text string"), spark.createDataFrame(wanted, "terms array<string>, doc_id string"), F.lit(".,;()"))
    got = {(" ".join(r.terms), r.doc_id): (r.match_pos, r.n_terms, r.excerpt) for r in found.collect()}
    ahead = far.split()
    assert got == {
        ("cat dog", "ends"): (0, 2, "Cat, dog"),
        ("cat dog", "tie"): (0, 1, " ".join(["Cat", *ahead[:19]])),
        ("cat dog", "better"): (41, 2, " ".join([*ahead[-10:], "(dog said the cat;", *ahead[:16]])),
        ("cat dog", "edge"): (0, 2, docs["edge"]),
        ("cat dog", "off"): (0, 1, " ".join(docs["off"].split()[:20])),
        ("cat", "better"): (0, 1, " ".join(["cat", *ahead[:19]])),
    }


def test_phrase_scores(spark):
    texts = {"x": ["new york is new. new York", "a a a a", "one", ""], "y": ["new york"]}
    docs = spark.createDataFrame([(g, t) for g, ts in texts.items() for t in ts], "grp string, text string")
    scored = phrase_scores(neighbour_counts(docs, F.lit("."), "grp"), "grp")
    want = {}
    for group, own in texts.items():
        words = [[w.strip(".") for w in t.lower().split()] for t in own]
        pairs = Counter(p for w in words for p in zip(w, w[1:]))
        n = sum(pairs.values())
        for (a, b), cnt in pairs.items():
            of_a = sum(c for p, c in pairs.items() if p[0] == a)
            of_b = sum(c for p, c in pairs.items() if p[1] == b)
            cells = [(cnt, of_a * of_b), (of_a - cnt, of_a * (n - of_b)), (of_b - cnt, (n - of_a) * of_b), (n - of_a - of_b + cnt, (n - of_a) * (n - of_b))]
            if cnt > of_a * of_b / n:
                want[group, a, b] = (cnt, round(2 * sum(o * math.log(o * n / e) for o, e in cells if o), 3))
    got = {(r.grp, r.term_a, r.term_b): (r.cnt, r.score) for r in scored.collect()}
    assert got.keys() == want.keys() and got["x", "new", "york"][0] == 2
    assert all(got[k][0] == want[k][0] and abs(got[k][1] - want[k][1]) < 0.0011 for k in want)


def test_excerpts_leave_other_words_in_their_text(spark, monkeypatch):
    kept, stored = [], excerpts.stored

    def counted(rows, name):
        kept.append(rows.count())
        return stored(rows, name)

    monkeypatch.setattr(excerpts, "stored", counted)
    docs = spark.createDataFrame([("d", " ".join(["word"] * 500) + " Cat")], "doc_id string, text string")
    wanted = spark.createDataFrame([(["cat"], "d")], "terms array<string>, doc_id string")
    assert [r.match_pos for r in best_passages(docs, wanted, F.lit(".")).collect()] == [500]
    assert max(kept) == 1
