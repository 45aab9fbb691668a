"""A delivery log bucketed by path removes the content shuffle."""

from tomeworks.operators.corpus import current_corpus
from tomeworks.operators.tfidf import term_freq
from tomeworks.operators.tokens import keyword_terms
from tomeworks.sources.tables import BookTables, save_bucketed_deliveries
from pyspark.sql import functions as F


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def _exchanged_scans(plan: str) -> list[str]:
    """The scan line below each exchange of the plan text."""
    lines = plan.splitlines()
    found = []
    for i, line in enumerate(lines):
        if "Exchange " in line:
            found.append(next((l for l in lines[i + 1:] if "Scan" in l), ""))
    return found


def test_bucketed_corpus_needs_no_text_exchange(spark, sf001, scratch):
    t = BookTables(spark, sf001)
    bucketed = save_bucketed_deliveries(t.book_files, "deliveries_by_path", 8)
    old = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        corpus = current_corpus(bucketed, t.file_removals)
        tf = term_freq(keyword_terms(corpus, F.lit(".,;:?!")))
        plan = _plan(tf)
        # Only the removal notices are shuffled; the text never is.
        assert not [scan for scan in _exchanged_scans(plan) if "content" in scan]
        plain = _plan(term_freq(keyword_terms(current_corpus(t.book_files, t.file_removals), F.lit(".,;:?!"))))
        assert [scan for scan in _exchanged_scans(plain) if "content" in scan]
        assert sorted(map(tuple, corpus.collect())) == sorted(map(tuple, current_corpus(t.book_files, t.file_removals).collect()))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", old)
        spark.sql("drop table if exists deliveries_by_path")
