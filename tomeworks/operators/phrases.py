"""Pairs of neighbouring terms that stand together more often than chance."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tomeworks.operators.tokens import keyword_term_array
from tomeworks.session import stored


def neighbour_counts(docs: DataFrame, punct: Column, key: str) -> DataFrame:
    """How often each pair of terms stands side by side in the texts of each
    ``key``: columns ``key``, term_a, term_b, cnt. Pairs are made within a
    document's row, so no text is moved."""
    terms = keyword_term_array(docs.select(key, "text"), punct).select(key, "terms")
    n = F.size("terms")
    pairs = F.arrays_zip(F.slice("terms", F.lit(1), n - 1).alias("a"), F.slice("terms", F.lit(2), n - 1).alias("b"))
    each = terms.filter(n >= 2).select(key, F.explode(pairs).alias("_p"))
    return each.groupBy(key, F.col("_p.a").alias("term_a"), F.col("_p.b").alias("term_b")).agg(F.count("*").alias("cnt"))


def _part(seen: Column, expected: Column) -> Column:
    return F.when(seen > 0, seen * F.log(seen / expected)).otherwise(0.0)


def phrase_scores(pairs: DataFrame, group: str) -> DataFrame:
    """Score the pairs of each ``group`` (term_a, term_b, cnt) by the
    log-likelihood ratio of their terms being independent, rounded to 3 places.
    Only pairs seen more often than independence predicts are kept.
    Columns: those of ``pairs`` and score."""
    pairs = stored(pairs, "phrases")
    first = stored(pairs.groupBy(group, "term_a").agg(F.sum("cnt").alias("_a")), "first-terms")
    second = stored(pairs.groupBy(group, "term_b").agg(F.sum("cnt").alias("_b")), "second-terms")
    totals = F.broadcast(first.groupBy(group).agg(F.sum("_a").alias("_n")))  # one row for each group
    rows = pairs.join(first, [group, "term_a"]).join(second, [group, "term_b"]).join(totals, group)
    both, a, b, n = (F.col(c).cast("double") for c in ("cnt", "_a", "_b", "_n"))
    cells = [(both, a * b), (a - both, a * (n - b)), (b - both, (n - a) * b), (n - a - b + both, (n - a) * (n - b))]
    score = F.lit(2.0) * sum((_part(seen, product / n) for seen, product in cells), F.lit(0.0))
    return rows.filter(both > a * b / n).select(*pairs.columns, F.round(score, 3).alias("score"))
