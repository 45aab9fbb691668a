"""Term counts of single texts."""

from collections import Counter

from pyspark.sql import functions as F

from tomeworks.operators.tokens import count_keyword_terms

# Made-up texts; two rows share the key "b".
TEXTS = [("a", "One two, two TWO. (one"), ("b", "two"), ("b", "two two"), ("c", ""), ("d", None), ("e", " \t ")]


def test_each_row_is_counted_apart_and_without_an_aggregate(spark, capsys):
    docs = spark.createDataFrame(TEXTS, "doc_id string, text string")
    found = count_keyword_terms(docs, F.lit(".,("))
    assert Counter(map(tuple, found.collect())) == Counter([("a", "one", 2), ("a", "two", 3), ("b", "two", 1), ("b", "two", 2)])
    assert count_keyword_terms(docs.filter("doc_id = 'c'"), F.lit(".")).collect() == []
    found.explain()
    assert "Aggregate" not in capsys.readouterr().out


def test_only_the_most_frequent_terms_leave_a_row(spark):
    texts = [*TEXTS, ("f", "z é 𝒳 ａ a b b"), ("g", "one")]  # ties in code-point order
    docs = spark.createDataFrame(texts, "doc_id string, text string")
    found = count_keyword_terms(docs, F.lit(".,("), k=2)
    want = [("a", "one", 2), ("a", "two", 3), ("b", "two", 1), ("b", "two", 2), ("f", "b", 2), ("f", "a", 1), ("g", "one", 1)]
    assert Counter(map(tuple, found.collect())) == Counter(want)
