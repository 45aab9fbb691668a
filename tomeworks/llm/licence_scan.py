"""Licence notices in texts, by a classifier of short stretches of text.

A logistic regression on the word pairs of a stretch names its licence family or
none. It is trained on short notices of each family and on stretches of the texts
themselves; pairs that are in no notice speak for none and are left out early. A prediction
counts only if it is surer than nearly all stretches without a licence are, and if
the stretch holds enough of the word pairs of one of the family's notices. Stretches
are about as long as the notices, so it does not matter what else is on the line.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tomeworks.session import stored

#: Notices as authors put them into their texts, by licence family.
NOTICES = {
    "apache": [
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance with the License.",
        "This project is released under the Apache License 2.0.",
    ],
    "bsd": [
        "Released under the BSD License.",
        "This software is distributed under the terms of the 3-clause BSD License.",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met.",
    ],
    "creative-commons": [
        "Licensed under CC BY 4.0.",
        "Licensed under CC BY-NC 4.0.",
        "Licensed under CC BY-SA 4.0.",
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    ],
    "gpl": [
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License.",
        "Released under the GNU Lesser General Public License, version 2.1.",
    ],
    "mit": [
        "Released under the MIT License.",
        "This software is distributed under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files.",
    ],
    "mozilla": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "Released under the Mozilla Public License, version 2.0.",
    ],
}
NONE = "none"
#: Share of the stretches without a licence that may look surer of a family than
#: the threshold.
FALSE_SHARE = 0.001
#: Least share of a notice's word pairs found in a stretch; of the line's, if it has fewer.
AGREEMENT = 0.5


def words_of(text: Column) -> Column:
    return F.array_remove(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), "")


def word_pairs(words: str) -> Column:
    """Hashes of neighbouring words, in order, of the column ``words``. One word
    stands for itself; the last of several has no pair (null)."""
    after = F.slice(words, 2, F.greatest(F.size(words) - 1, F.lit(1)))
    return F.zip_with(words, after, lambda a, b: F.when(b.isNotNull() | (F.size(words) == 1), F.xxhash64(a, b)))


def notice_pairs(spark: SparkSession) -> DataFrame:
    """The word pairs of ``NOTICES``: notice (number), family, pair, size (number of
    pairs in the notice), own (whether no other family has the pair)."""
    rows = [(family, text) for family, texts in NOTICES.items() for text in texts]
    rows = spark.createDataFrame([(k, *row) for k, row in enumerate(rows)], "notice int, family string, text string")
    rows = rows.withColumn("words", words_of(F.col("text"))).withColumn("pairs", F.array_distinct(F.array_compact(word_pairs("words"))))
    rows = rows.select("notice", "family", F.explode("pairs").alias("pair"), F.size("pairs").alias("size"))
    own = rows.groupBy("pair").agg((F.count_distinct("family") == 1).alias("own"))
    return rows.join(own, "pair").select("notice", "family", "pair", "size", "own")


def stretches(size: Column) -> Column:
    """Numbers of the stretches that hold a word at ``position``. They are twice
    ``size`` words long and each begins in the middle of the one before, so that
    any ``size`` words in a row are together in one."""
    last = F.floor(F.col("position") / size)
    return F.explode(F.sequence(F.greatest(last - 1, F.lit(0)), last)).alias("stretch")


def like_notices(found: DataFrame, notices: DataFrame) -> DataFrame:
    """The stretches that agree with a notice: id, size, stretch, family.

    ``found``: id and n_pairs of a line, position and pair. A stretch must also hold
    a pair that only this family's notices have: others do not tell them apart."""
    met = found.join(F.broadcast(notices), "pair").select("id", "n_pairs", "notice", "family", "size", "own", "pair", stretches(F.col("size")))
    met = met.groupBy("id", "n_pairs", "notice", "family", "size", "stretch").agg(F.count_distinct("pair").alias("n"), F.max("own").alias("own"))
    enough = F.col("n") >= AGREEMENT * F.least("n_pairs", "size")
    return met.where(enough & F.col("own")).select("id", "size", "stretch", "family").distinct()


def train(found: DataFrame, notices: DataFrame) -> tuple[DataFrame, dict[str, float], float]:
    """Weights of word pairs (pair, family, weight), the bias of each family, and
    the least probability that counts.

    ``found``: id of a line, position and pair, for lines that agree with no notice
    (others may well have one). All their stretches are learned from as text without
    a licence; those with the same pairs are one row that weighs as much as all of them."""
    spark = found.sparkSession
    longest = 2 * notices.agg(F.max("size")).first()[0]
    others = found.groupBy("id", F.floor(F.col("position") / longest).alias("stretch")).agg(F.sort_array(F.collect_set(F.col("pair").cast("string"))).alias("pairs"))
    others = others.groupBy("pairs").agg(F.count("*").alias("n")).withColumn("kind", F.monotonically_increasing_id())
    others = stored(others.withColumn("family", F.lit(NONE)), "background")
    total = others.agg(F.sum("n")).first()[0] or 1
    known = notices.groupBy("notice", "family").agg(F.collect_list(F.col("pair").cast("string")).alias("pairs")).drop("notice")
    nothing = spark.createDataFrame([(NONE, [])], "family string, pairs array<string>")
    classes = [NONE, *sorted(NOTICES)]
    label = F.array_position(F.array(*map(F.lit, classes)), F.col("family")).cast("double") - 1
    rows = known.withColumn("weight", F.lit(total / 20)).union(others.select("family", "pairs", F.col("n").cast("double")))
    rows = rows.union(nothing.withColumn("weight", F.lit(1.0))).withColumn("label", label)
    vocabulary = sorted(str(row.pair) for row in notices.select("pair").distinct().collect())
    counter = CountVectorizerModel.from_vocabulary(vocabulary, inputCol="pairs", outputCol="features")
    model = LogisticRegression(weightCol="weight", family="multinomial", regParam=1e-4, maxIter=40).fit(counter.transform(rows))
    table, bias = model.coefficientMatrix.toArray(), model.interceptVector.toArray()
    weights = [(int(p), family, float(table[c, k] - table[0, k])) for k, p in enumerate(vocabulary) for c, family in enumerate(classes) if c]
    biases = {family: float(bias[c] - bias[0]) for c, family in enumerate(classes) if c}
    weights = spark.createDataFrame(weights, "pair long, family string, weight double")
    background = others.select("kind", "n", F.explode(F.col("pairs").cast("array<long>")).alias("pair"))
    false = stored(family_scores(background, ["kind", "n"], weights, biases).groupBy("kind", "n").agg(F.max("probability").alias("p")), "false-scores")
    limit = false.agg(F.percentile("p", 1 - FALSE_SHARE, F.col("n"))).scalar() - 1e-12
    least = false.where(F.col("p") >= limit).agg(F.min("p")).first()[0]
    return weights, biases, max(0.5, least or 0.0)


def family_scores(pairs: DataFrame, keys: list[str], weights: DataFrame, biases: dict[str, float]) -> DataFrame:
    """Probability of each licence family against none, for every stretch with
    word pairs of a notice: ``keys``, family, probability."""
    bias = F.lit(0.0)
    for family, value in biases.items():
        bias = F.when(F.col("family") == family, F.lit(value)).otherwise(bias)
    found = pairs.join(weights, "pair").groupBy(*keys, "family").agg(F.sum("weight").alias("weight"))
    return found.select(*keys, "family", (1 / (1 + F.exp(-F.col("weight") - bias))).alias("probability"))


def scan_licences(docs: DataFrame) -> DataFrame:
    """The licence notices in every text of ``docs`` (doc_id, text).

    Columns: doc_id, n_notices, licences (array of line, family, probability; lines
    are counted from 0). A notice may share its line with other text and with notices
    of other families; each family is listed once for a line. Null and empty texts
    have no notices. Rows that repeat a doc_id are listed once, with the notices of
    all; rows without a doc_id are left out."""
    notices = stored(notice_pairs(docs.sparkSession), "notices")
    known = F.array(*[F.lit(row.pair) for row in notices.select("pair").distinct().collect()])
    lines = docs.where("doc_id IS NOT NULL").select("doc_id", F.posexplode(F.split("text", "\n")).alias("line", "text"))
    lines = lines.select("doc_id", "line", words_of(F.col("text")).alias("words")).select("doc_id", "line", word_pairs("words").alias("all"))
    # Numbered before they are filtered: Spark would else work out the pairs once more for the filter.
    lines = lines.withColumn("pairs", F.array_intersect("all", known)).withColumn("id", F.monotonically_increasing_id()).where("size(pairs) > 0")
    places = F.filter(F.transform("all", lambda pair, k: F.struct(k.alias("position"), pair.alias("pair"))), lambda at: F.array_contains("pairs", at.pair))
    lines = lines.select("id", "doc_id", "line", F.size(F.array_distinct(F.array_compact("all"))).alias("n_pairs"), places.alias("places"))
    lines = stored(lines, "lines")
    found = lines.select("id", "n_pairs", F.inline("places"))
    like = stored(like_notices(found, notices), "like-notices")
    weights, biases, least = train(found.join(like, "id", "left_anti"), notices)
    keys = ["id", "size", "stretch"]
    inside = found.join(like.select("id", "size").distinct(), "id").select("id", "size", "pair", stretches(F.col("size"))).distinct()
    sure = family_scores(inside, keys, weights, biases).where(F.col("probability") >= least)
    best = sure.join(like, [*keys, "family"]).groupBy("id", "family").agg(F.max("probability").alias("probability"))
    notice = F.struct("line", "family", "probability")
    by_doc = best.join(lines.select("id", "doc_id", "line"), "id").groupBy("doc_id").agg(F.sort_array(F.collect_list(notice)).alias("licences"))
    listed = docs.where("doc_id IS NOT NULL").select("doc_id").distinct().join(by_doc, "doc_id", "left")
    return listed.select("doc_id", F.when(F.col("licences").isNull(), 0).otherwise(F.size("licences")).alias("n_notices"), "licences")


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """The licence notices in every document of ``documents``."""
    return scan_licences(spark.read.parquet(f"{folder}/documents.parquet"))
