"""Counting, ranking and top-k.

Counts are plain ``groupBy`` aggregations, which Spark splits into a partial
aggregate before the shuffle and a final one after it, so a word present in
every partition still crosses the network once per partition. Global
top-k runs as a distributed partial top-k (``TakeOrderedAndProject``);
per-group top-k as a window with a group limit, which Spark also applies
before the shuffle. A rank over a whole table is numbered per range
partition with offsets, never in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tomeworks.session import cut_lineage


def check_k(k: int) -> int:
    """Reject anything but an integer ``k >= 1``."""
    if isinstance(k, bool) or not isinstance(k, int) or k < 1:
        raise ValueError(f"k must be an integer >= 1, got {k!r}")
    return k


def word_counts(terms: DataFrame, term: str = "term") -> DataFrame:
    """Occurrences of each term: columns term, cnt."""
    return terms.groupBy(F.col(term).alias("term")).agg(F.count("*").alias("cnt"))


def filter_min_count(counts: DataFrame, n: int = 3, cnt: str = "cnt") -> DataFrame:
    """Keep terms seen at least ``n`` times."""
    return counts.filter(F.col(cnt) >= n)


def count_order(value: str = "cnt", term: str = "term") -> list[Column]:
    """Descending count, ties by ascending term (code-point order)."""
    return [F.desc(value), F.asc(term)]


def sort_by_count(counts: DataFrame, value: str = "cnt", term: str = "term") -> DataFrame:
    """The vocabulary by descending count, ties by term."""
    return counts.orderBy(*count_order(value, term))


def top_k(counts: DataFrame, k: int, value: str = "cnt", term: str = "term") -> DataFrame:
    """The first ``k`` rows by descending count, ties by term, with a 1-based
    ``rank``. Columns: rank, then the input columns."""
    check_k(k)
    best = counts.orderBy(*count_order(value, term)).limit(k)
    ranked = best.withColumn(
        "rank", F.row_number().over(Window.orderBy(*count_order(value, term))).cast("int")
    )
    return ranked.select("rank", *[c for c in counts.columns])


def top_k_per_group(
    rows: DataFrame, group: list[str] | str, order: list[Column], k: int, rank: str = "rank"
) -> DataFrame:
    """The first ``k`` rows of each group under ``order``, with a 1-based rank.

    Spark turns the rank filter into a group limit that also runs before the
    shuffle, so a group of any size sends at most ``k`` rows per partition."""
    check_k(k)
    group = [group] if isinstance(group, str) else list(group)
    w = Window.partitionBy(*group).orderBy(*order)
    return rows.withColumn(rank, F.row_number().over(w).cast("int")).filter(F.col(rank) <= k)


def dense_index(df: DataFrame, order: list[Column | str], name: str = "index") -> DataFrame:
    """Add a dense 0-based ``name`` numbering all rows in ``order``.

    The rows are range-partitioned on the order, numbered within each
    partition, and shifted by the sizes of the partitions before them. The
    numbered rows are checkpointed so the partition numbering is fixed; only
    one row per partition reaches the broadcast of offsets."""
    spark = df.sparkSession
    n = max(int(spark.conf.get("spark.sql.shuffle.partitions")), 1)
    numbered = (
        df.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_row", F.monotonically_increasing_id())
    )
    numbered = cut_lineage(numbered)
    sizes = numbered.groupBy("_part").agg(
        F.count("*").alias("_n"), F.min("_row").alias("_first")
    )
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(
        "_part", "_first", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset")
    )
    out = numbered.join(F.broadcast(offsets), "_part")
    return out.withColumn(name, (F.col("_offset") + F.col("_row") - F.col("_first")).cast("bigint")).drop(
        "_part", "_row", "_first", "_offset"
    )


def rank_all(counts: DataFrame, value: str = "cnt", term: str = "term") -> DataFrame:
    """Every term with a distinct 1-based rank by descending count, ties by
    term. Columns: rank, term, cnt."""
    ranked = dense_index(counts, count_order(value, term), "_idx")
    return ranked.select((F.col("_idx") + 1).alias("rank"), term, value)


def remove_stopwords(terms: DataFrame, stop: DataFrame, term: str = "term") -> DataFrame:
    """Drop rows whose ``term`` equals a stop word exactly. ``stop`` is a
    one-column ``term`` table; it is broadcast when small."""
    s = stop.select(F.col("term").alias("_stop")).distinct()
    return terms.join(s, F.col(term) == F.col("_stop"), "left_anti")


def collapse_terms(ranked: DataFrame, term: str = "term", value: str = "cnt", pos: str = "rank") -> DataFrame:
    """One row per term: ``pos`` is its first position, ``value`` the value of
    its last row, as when rows are written into a dictionary in order.
    Columns: term, value, pos."""
    return ranked.groupBy(F.col(term).alias("term")).agg(
        F.max_by(value, pos).alias("value"), F.min(pos).alias("pos")
    )


def running_sum(
    df: DataFrame, keys: list[str], order: list[Column | str], value: str, name: str = "running"
) -> DataFrame:
    """Add ``name``: the sum of ``value`` over the rows of the same ``keys``
    up to and including this row in ``order``.

    Rows are range-partitioned on (keys, order), so one key's rows may span
    many partitions and no key is confined to one task. Each partition sums
    its own rows; each (key, partition) then adds the totals of that key in
    earlier partitions, a table with one row per key and partition."""
    spark = df.sparkSession
    n = max(int(spark.conf.get("spark.sql.shuffle.partitions")), 1)
    parted = cut_lineage(df.repartitionByRange(n, *keys, *order).withColumn("_part", F.spark_partition_id()))
    inside = Window.partitionBy("_part", *keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    local = parted.withColumn("_local", F.sum(value).over(inside))
    totals = parted.groupBy("_part", *keys).agg(F.sum(value).alias("_t"))
    earlier = Window.partitionBy(*keys).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("_part", *keys, F.coalesce(F.sum("_t").over(earlier), F.lit(0)).alias("_off"))
    out = local.join(offsets, ["_part", *keys])
    return out.withColumn(name, F.col("_off") + F.col("_local")).drop("_part", "_local", "_off")
