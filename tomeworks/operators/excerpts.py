"""The passage of a document that matches a set of terms best."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tomeworks.functions.text import lowercase, split_on_whitespace, strip_one_edge
from tomeworks.session import stored

#: Tokens shown before a match and after it.
BEFORE, AFTER = 10, 19


def best_passages(docs: DataFrame, wanted: DataFrame, punct: Column) -> DataFrame:
    """For each row of ``wanted`` (terms: array without repeats, doc_id) the
    passage of the document (``docs``: doc_id, text) around a match that holds
    the most different terms; of equals, the first. A passage reaches from 10
    tokens before the match to 19 after it, cut at the document's ends.

    Columns: terms, doc_id, match_pos (0-based), n_terms, excerpt (the tokens as
    written, joined by single spaces). Rows without a match are left out. The
    documents are cut into tokens once; of these, only requested terms are matched."""
    texts = stored(docs.select("doc_id", split_on_whitespace("text").alias("tokens")), "tokens")
    asked = wanted.select("terms", "doc_id", F.explode("terms").alias("term"))
    known = stored(asked.select("term").distinct(), "asked-terms")
    tokens = texts.select("doc_id", F.posexplode("tokens").alias("pos", "token"))
    tokens = tokens.select("doc_id", "pos", strip_one_edge(lowercase("token"), punct).alias("term")).join(known, "term", "left_semi")
    matches = tokens.join(asked, ["doc_id", "term"]).select("terms", "doc_id", "pos", "term")
    around = Window.partitionBy("terms", "doc_id").orderBy("pos").rangeBetween(-BEFORE, AFTER)
    rated = matches.withColumn("n_terms", F.size(F.collect_set("term").over(around)))
    top = rated.groupBy("terms", "doc_id").agg(F.min(F.struct((-F.col("n_terms")).alias("_less"), "pos")).alias("_b"))
    best = stored(top.select("terms", "doc_id", F.col("_b.pos").alias("match_pos"), (-F.col("_b._less")).alias("n_terms")), "matches")
    begin = F.greatest(F.col("match_pos") - BEFORE, F.lit(0))
    shown = F.slice("tokens", begin + 1, F.col("match_pos") + AFTER + 1 - begin)
    joined = best.join(texts, "doc_id")
    return joined.select("terms", "doc_id", F.col("match_pos").cast("long").alias("match_pos"), "n_terms", F.array_join(shown, " ").alias("excerpt"))
