"""Benchmark passages against a plain search, on texts made up for the test."""

from tomeworks.llm.passages import clean_documents, contamination

from llm.conftest import prose


def test_contamination(spark, make_docs):
    item, short = prose(1, 25), "Zebra quince"
    rows = [
        (1, f"before {item.upper()} after"),
        (2, " ".join(item.split(" ")[3:15]) + " tail"),
        (3, " ".join(item.split(" ")[:9])),  # one word too few
        (4, f"a ZEBRA, quince; {item} {item}"),
        (5, None), (6, ""), (7, "... !"), (8, prose(2, 30_000)), (None, short),
    ]
    items = spark.createDataFrame([(7, item, "t"), (12, short, "t"), (13, None, "t"), (14, "?!", "t"), (15, item, "t")], "item_id long, text string, term string")
    docs = make_docs(rows)
    found = contamination(docs, items)
    got = {r.doc_id: (r.n_words, r.n_hit, r.n_items, r["items"]) for r in found.collect()}
    assert got == {
        1: (27, 25, 2, ["15", "7"]), 2: (13, 12, 2, ["15", "7"]), 3: (9, 0, 0, []), 4: (53, 52, 3, ["12", "15", "7"]),
        5: (0, 0, 0, []), 6: (0, 0, 0, []), 7: (0, 0, 0, []), 8: (30_000, 0, 0, []), None: (2, 2, 1, ["12"]),
    }
    left = clean_documents(docs, found)
    assert left.columns == docs.columns
    assert {r.doc_id for r in left.collect()} == {3, 5, 6, 7, 8, None}
    assert contamination(docs, items.limit(0)).where("n_hit > 0").count() == 0
    assert contamination(docs.limit(0), items).count() == 0


def test_proximity(spark, make_docs):
    words = prose(5, 10).split(" ")
    docs = make_docs([(1, " ".join([*words[:5], "extra", *words[5:]])), (2, " ".join(words[::-1]))])
    items = spark.createDataFrame([(1, " ".join(words))], "item_id long, text string")
    assert {r.doc_id: r.n_items for r in contamination(docs, items, slop=1).collect()} == {1: 1, 2: 0}
    assert {r.doc_id: r.n_items for r in contamination(docs, items).collect()} == {1: 0, 2: 0}


def test_proximity_at_the_beginning(spark, make_docs):
    """The rarest word, the sixth of the passage, stands a place too early."""
    words = prose(5, 10).split(" ")
    moved = " ".join([*words[:4], words[5], words[4], *words[6:]])
    docs = make_docs([(1, moved), (2, f"further inside {moved}"), (3, " ".join(words[:5] + words[6:]))])
    items = spark.createDataFrame([(1, " ".join(words))], "item_id long, text string")
    assert {r.doc_id: (r.n_items, r.n_hit) for r in contamination(docs, items, slop=2).collect()} == {1: (1, 9), 2: (1, 10), 3: (0, 0)}
