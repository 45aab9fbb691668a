"""Held-out quality of the learned classifiers."""

import pytest
from pyspark.sql import functions as F

from tomeworks.operators.learn import train_centroids
from tomeworks.plans.context import Library
from tomeworks.plans.learn import book_term_counts


@pytest.mark.parametrize("label,group,floor", [("genre", ["lang"], 0.84), ("lang", None, 0.95)])
def test_held_out_accuracy(spark, data_root, label, group, floor):
    lib = Library(spark, f"{data_root}/sf0.1")
    counts = book_term_counts(lib)
    catalog = lib.tables.book_catalog.select("book_id", F.col(label).alias("label"), "lang")
    known = catalog.filter(F.col("label").isNotNull()).join(counts.select("book_id").distinct(), "book_id")
    right = total = 0
    for split in range(4):
        # A fixed quarter of the books, the same in every job.
        held_out = F.crc32(F.concat(F.lit(f"{split}:"), F.col("book_id").cast("string")).cast("binary")) % 4 == 0
        test, train = known.filter(held_out), known.filter(~held_out)
        model = train_centroids(counts, train.select("book_id", "label", *(group or [])), "book_id", group, by_subject=label == "genre")
        pred = model.predict(counts.join(test.select("book_id"), "book_id", "left_semi"), "book_id")
        hits = test.join(pred.withColumnRenamed("label", "p"), "book_id").agg(
            F.sum((F.col("p") == F.col("label")).cast("int")), F.count("*")
        ).first()
        right += hits[0]
        total += hits[1]
    assert total >= 100 and right / total >= floor
