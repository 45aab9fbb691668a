"""JSON sinks.

``write_json_object`` writes one JSON object whose keys follow a given order
without gathering the entries into one task: the entries are range-sorted
across the cluster and each task writes its slice as ``"key":value`` lines,
so the part files, concatenated in name order, are the object. The opening
and closing braces are rows of their own, and only the first entry has no
leading comma.
"""

from __future__ import annotations

import json
from collections import OrderedDict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_json_object(
    entries: DataFrame, path: str, key: str, value: str, order: str, one_file: bool = False
) -> None:
    """Write ``entries`` as one JSON object from ``key`` to ``value`` with the
    keys in ``order``; replaces earlier output at ``path``. Keys must be
    distinct (see ``collapse_terms``). ``one_file`` writes a single part file,
    through one task: for results of a bounded size, such as a top k."""
    spark = entries.sparkSession
    fragment = F.to_json(F.create_map(F.col(key), F.col(value)))
    body = fragment.substr(F.lit(2), F.length(fragment) - 2)
    first = entries.agg(F.min(order)).scalar()
    line = F.when(F.col(order) == first, body).otherwise(F.concat(F.lit(","), body))
    order_type = entries.schema[order].dataType
    items = entries.select(
        F.lit(1).alias("_part"), F.col(order).alias("_pos"), line.alias("value")
    )
    braces = spark.createDataFrame([(0, "{"), (2, "}")], "_part int, value string").select(
        "_part", F.lit(None).cast(order_type).alias("_pos"), "value"
    )
    rows, by = items.unionByName(braces), ["_part", "_pos"]
    ordered = rows.repartition(1).sortWithinPartitions(*by) if one_file else rows.orderBy(*by)
    ordered.select("value").write.mode("overwrite").text(path)


def read_json_object(path: str) -> "OrderedDict[str, object]":
    """Read back an object written by ``write_json_object`` (key order kept).
    Meant for modest outputs: the object is assembled on the caller."""
    from pyarrow import fs as pafs

    from tomeworks.session import arrow_filesystem

    filesystem, base = arrow_filesystem(path)
    infos = filesystem.get_file_info(pafs.FileSelector(base))
    parts = sorted(
        i.path for i in infos if i.type == pafs.FileType.File and i.base_name.startswith("part-")
    )
    text = "".join(filesystem.open_input_stream(p).read().decode("utf-8") for p in parts)
    return json.loads(text, object_pairs_hook=OrderedDict)


def read_json_entries(spark: SparkSession, path: str) -> DataFrame:
    """The entries of an object written by ``write_json_object``, read by Spark
    however large the object. Columns: pos (0-based place in the object), term, value."""
    from tomeworks.operators.counts import dense_index

    place = ["_file", "_start", "_line"]
    lines = spark.read.text(path).select(
        F.col("_metadata.file_name").alias("_file"),
        F.col("_metadata.file_block_start").alias("_start"),
        F.monotonically_increasing_id().alias("_line"),
        F.ltrim("value", F.lit(",")).alias("entry"),
    )
    entries = dense_index(lines.filter(~F.col("entry").isin("{", "}")), place, "pos")
    parsed = F.from_json(F.concat(F.lit("{"), "entry", F.lit("}")), "map<string,double>")
    return entries.select("pos", F.explode(parsed).alias("term", "value"))


def write_counts_json(
    ranked: DataFrame, path: str, term: str = "term", value: str = "cnt", pos: str = "rank", one_file: bool = False
) -> None:
    """Write ranked word counts as one JSON object in rank order, in a single
    part file with ``one_file``.

    A term that occurs in several rows keeps its first position and the
    value of its last row, as a dictionary filled in rank order would."""
    from tomeworks.operators.counts import collapse_terms

    collapsed = collapse_terms(ranked, term=term, value=value, pos=pos)
    write_json_object(collapsed, path, key="term", value="value", order="pos", one_file=one_file)


def write_keywords_json(keywords: DataFrame, path: str, flat: bool = False, k: int | None = None) -> None:
    """Write TF-IDF keywords.

    By default as JSON records (one per document and keyword) that keep
    ``doc_id``, since the output grows with the corpus. With ``flat=True``,
    as one object from term to score over all documents in doc_id order, a
    later document's score overwriting an earlier one's."""
    if not flat:
        keywords.write.mode("overwrite").json(path)
        return
    from tomeworks.operators.tfidf import flatten_keywords

    flat_rows = flatten_keywords(keywords, k=k)
    write_json_object(flat_rows, path, key="term", value="score", order="first_pos")
