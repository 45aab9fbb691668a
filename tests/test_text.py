"""Tokenizers, lowercasing and the two strip rules on hand-made rows."""

import pytest
from pyspark.sql import functions as F

from tomeworks.functions import text as X
from tomeworks.operators import counts, tokens

from conftest import make_corpus

# The characters of a list-like punctuation file: brackets, quotes and commas count too.
PUNCT = '.,:;\'!?"[]'


def punct():
    return F.lit(PUNCT)


def one(spark, expr, value):
    return spark.createDataFrame([(value,)], "v string").select(expr(F.col("v")).alias("r")).first()["r"]


def test_lowercase_full_mapping(spark):
    assert one(spark, X.lowercase, "İNVAR") == "i̇nvar"
    assert one(spark, X.lowercase, "ΚΑΛΟΣΙΣ fan") == "καλοσις fan"
    assert one(spark, X.lowercase, "Σ") == "σ"
    assert one(spark, X.lowercase, "ǄA ﬁ") == "ǆa ﬁ"


def test_join_lines(spark):
    assert one(spark, X.join_lines, "a\r\nb\n\n") == "a b "
    assert one(spark, X.join_lines, "a b\x1cc") == "a b c"


def test_space_tokens_keep_other_whitespace(spark):
    got = one(spark, X.space_token_array, "a\tb c　d x\u000by\r\nz")
    assert got == ["a\tb c　d", "x", "y", "z"]


def test_whitespace_tokens(spark):
    got = one(spark, X.whitespace_token_array, "a\tb c　d​e­f﻿g  \n")
    assert got == ["a", "b", "c", "d​e­f﻿g"]


def test_line_count(spark):
    assert one(spark, X.line_count, "a\r\nb\nc") == 3
    assert one(spark, X.line_count, "") == 1
    assert one(spark, X.line_count, "a\r\r\n") == 3


def test_f1_word_counts(spark):
    docs = make_corpus(spark, ["The cat\r\nthe  dog\n\nTHE cat", "a\tb cat I dog"])
    terms = tokens.explode_tokens(docs, X.space_token_array("text"))
    vocab = counts.word_counts(terms)
    q1 = counts.top_k(counts.filter_min_count(vocab, 3), 40)
    assert [(r.term, r.cnt) for r in q1.collect()] == [("cat", 3), ("the", 3)]
    stop = spark.createDataFrame([("the",), ("a",)], "term string")
    q2 = counts.top_k(counts.remove_stopwords(vocab, stop), 40)
    assert [(r.term, r.cnt) for r in q2.collect()] == [("cat", 3), ("dog", 2), ("a\tb", 1), ("i", 1)]
    long = counts.word_counts(tokens.filter_min_length(terms, 2))
    q3 = counts.top_k(counts.remove_stopwords(long, stop), 40)
    assert [(r.term, r.cnt) for r in q3.collect()] == [("cat", 3), ("dog", 2), ("a\tb", 1)]
    ws = one(spark, X.whitespace_token_array, "a\tb cat I dog")
    assert ws == ["a", "b", "cat", "i", "dog"]


STRIP_CASES = [
    ("said,", "said", "said"),
    ("'tis", "tis", "tis"),
    ('"hi"', "hi", '"hi'),
    ("[note]", "note", "[note"),
    ('end."', "end.", "end."),
    ("...", ".", ".."),
    ("?!", "", "?"),
    (".", "", "."),
    ("o'er", "o'er", "o'er"),
    ("(x)", "(x)", "(x)"),
    ("“hi”", "“hi”", "“hi”"),
]


@pytest.mark.parametrize("token,two,one_edge", STRIP_CASES)
def test_f2_strip_rules(spark, token, two, one_edge):
    row = spark.createDataFrame([(token,)], "t string").select(
        X.strip_two_edges("t", punct()).alias("two"), X.strip_one_edge("t", punct()).alias("one")
    ).first()
    assert (row.two, row.one) == (two, one_edge)


def test_missing_punctuation_strips_nothing(spark):
    row = spark.createDataFrame([("said,",)], "t string").select(
        X.strip_one_edge("t", F.lit(None).cast("string")).alias("one")
    ).first()
    assert row.one == "said,"


def test_supplementary_characters_count_once(spark):
    assert one(spark, lambda c: F.length(c), "𝔸b") == 2
    row = spark.createDataFrame([("x𝔸",)], "t string").select(
        X.strip_one_edge("t", F.lit("𝔸")).alias("one")
    ).first()
    assert row.one == "x"
