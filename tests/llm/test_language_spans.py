"""Languages of texts: held-out documents, mixed texts, and the cheapest path against
an enumeration of all paths."""

from itertools import product

import numpy as np
from pyspark.sql import functions as F

from tomeworks.llm.language_spans import cheapest_path, document_languages, label_languages, learn_languages

# Made-up phrases of three languages, one of them in a script of its own.
PHRASES = {"en": "the thing that was there with them", "fr": "les eaux que vous avez été", "ru": "это было что они там"}


def known(spark, extra=()):
    rows = [(f"{text} {text}", lang) for lang, text in PHRASES.items()] * 3
    return learn_languages(spark.createDataFrame([*rows, *extra], "text string, lang string"))


def test_cheapest_path():
    made = np.random.default_rng(2)
    n = np.array([3, 0, 6, 1, 5])
    scores = made.normal(size=(n.sum(), 3)) * 3
    scores[made.random(scores.shape) < 0.2] = -np.inf
    scores[:, 0] = np.where(np.isinf(scores).all(1), 0, scores[:, 0])
    found = cheapest_path(scores, n, 2.0)

    def worth(path, own):
        return own[np.arange(len(path)), path].sum() - 2.0 * (np.diff(path) != 0).sum()

    for begin, size in zip(np.cumsum(n) - n, n, strict=True):
        own = scores[begin : begin + size]
        best = max((worth(np.array(p, int), own) for p in product(range(3), repeat=size)), default=0)
        assert np.isclose(worth(found[begin : begin + size], own), best)


def test_mixed_and_odd_texts(spark, make_docs):
    en, fr, ru = PHRASES.values()
    texts = [None, "", "12 — €!", f"{en}. {fr}! {fr}", f"{ru} {ru}, {en}", "한국어", en.upper(), f"{en} " * 30_000, f"{en} {ru}"]
    rows = {k: r for k, r in enumerate(sorted(label_languages(make_docs(list(enumerate(texts))), known(spark)).collect()))}
    assert [rows[k].lang_pred for k in range(5)] == ["und", "und", "und", "fr", "ru"]
    assert [rows[k].lang_pred for k in (6, 7, 8)] == ["en"] * 3 and rows[5].lang_pred in PHRASES
    assert [rows[k].score for k in range(3)] == [0, 0, 0] and all(0 <= r.score <= 1 for r in rows.values())
    assert [tuple(s) for s in rows[3].spans] == [(0, len(en), "en"), (len(en) + 2, len(texts[3]), "fr")]
    assert [s.lang for s in rows[4].spans] == ["ru", "en"] and 0.5 < rows[4].score < 0.7


def test_unseen_documents(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang")
    rows = document_languages(spark, sf001).join(docs, "doc_id").where("held_out AND lang IS NOT NULL").collect()
    assert sum(r.lang == r.lang_pred for r in rows) >= 0.97 * len(rows)


def test_nothing_learned_and_empty_table(spark, make_docs):
    none = learn_languages(spark.createDataFrame([], "text string, lang string"))
    docs = make_docs([(1, "some words"), (1, "some words"), (None, "x")])
    assert [(r.lang_pred, r.score) for r in label_languages(docs, none).collect()] == [("und", 0.0)] * 3
    assert label_languages(docs.where(F.lit(False)), known(spark)).count() == 0
