"""Approximate statistics stay within their stated bounds of the exact ones."""

from pyspark.sql import functions as F

from tomeworks.functions.text import space_token_array
from tomeworks.plans import core, jobs, sketches as approx
from tomeworks.plans.context import Library


def test_approx_top_words(spark, sf001):
    exact = core.vocabulary_counts(spark, sf001)
    total = exact.agg(F.sum("cnt")).first()[0]
    counts = {r.term: r.cnt for r in exact.collect()}
    c40 = sorted(counts.values(), reverse=True)[39]
    got = {r.term: r.est_cnt for r in approx.approx_top_words(spark, sf001).collect()}
    assert len(got) <= 40
    for t, est in got.items():
        assert abs(est - counts[t]) <= 0.001 * total
        assert counts[t] >= c40 - 0.002 * total
    for t, c in counts.items():
        if c > c40 + 0.002 * total:
            assert t in got


def test_approx_document_frequencies(spark, sf001):
    exact = {r.term: r.df for r in core.document_frequencies(spark, sf001).collect()}
    n = core.corpus_size(spark, sf001).first().n_docs
    got = {r.term: r.est_df for r in approx.approx_document_frequencies(spark, sf001).collect()}
    for t, df in exact.items():
        if df >= 0.001 * n:
            assert t in got
    for t, est in got.items():
        assert abs(est - exact[t]) <= 0.001 * n + 0.5


def test_approx_vocabulary_and_quantiles(spark, sf001):
    n_terms = core.vocabulary_counts(spark, sf001).count()
    est = approx.approx_vocabulary_size(spark, sf001).first().approx_terms
    assert abs(est - n_terms) <= 0.03 * n_terms
    lengths = sorted(r.n for r in core.whitespace_tokens(spark, sf001).groupBy("doc_id").agg(F.count("*").alias("n")).collect())
    n_docs = core.current_corpus(spark, sf001).count()
    lengths = [0] * (n_docs - len(lengths)) + lengths
    for r in approx.approx_document_length_quantiles(spark, sf001).collect():
        positions = [i for i, x in enumerate(lengths) if x == r.n_tokens]
        assert positions
        assert any((r.q - 0.01) * n_docs - 1 <= p <= (r.q + 0.01) * n_docs + 1 for p in positions)


def test_vocabulary_of_every_span(spark, sf001):
    docs = [(r.shelf_id, r.modified_at.replace(day=1).date(), set(r.tokens)) for r in Library(spark, sf001).corpus.select("shelf_id", "modified_at", space_token_array("text").alias("tokens")).collect()]
    months = sorted({m for _, m, _ in docs})
    rows = {tuple(r)[:3]: tuple(r)[3:] for r in approx.vocabulary_of_any_span(spark, sf001).collect()}
    want = {}
    for first in months:
        for last in (m for m in months if m >= first):
            within = [(s, t) for s, m, t in docs if first <= m <= last]
            for shelf in {None, *(s for s, _ in within)}:
                own = [t for s, t in within if shelf in (None, s)]
                want[first, last, shelf] = len(own), len(set().union(*own))
    assert rows.keys() == want.keys()
    for key, (n_docs, terms) in want.items():
        assert rows[key][0] == n_docs and abs(rows[key][1] - terms) <= max(1, 0.03 * terms)
