"""Distributed union-find over a table of links."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tomeworks.session import stored

#: Every so many rounds the order of ids is a random one.
SHUFFLED = 3


def components(links: DataFrame) -> DataFrame:
    """Connected components of ``links`` (two id columns; a link of an id with
    itself, or with a null, says nothing). Columns: id, component (the
    component's smallest id); ids without a link to another are left out.

    Every round merges each id into the first of its neighbours and keeps only
    the links between what is left, until no link remains, so the work shrinks
    from round to round and no component is ever gathered in one place. Smallest
    ids first dissolves a star within two rounds, but shortens a chain in
    ascending order by one id only; a random order about halves that."""
    one, other = links.columns
    links = links.select(F.col(one).alias("a"), F.col(other).alias("b")).where("a != b")
    merges: list[DataFrame] = []
    while True:
        links = stored(links, "links")
        merge = stored(_merged(links, len(merges) + 1), "merge")
        merges.append(merge)
        left = merge.select("a", F.col("into").alias("from"))
        right = merge.select(F.col("a").alias("b"), "into")
        joined = links.join(left, "a").join(right, "b").where("from != into")
        links = joined.select(F.least("from", "into").alias("a"), F.greatest("from", "into").alias("b")).distinct()
        if links.isEmpty():
            break
    # From the last merge back to the first: each is joined once, and only the
    # first has a row for every id.
    found = merges[-1].select(F.col("a").alias("id"), F.col("into").alias("component"))
    for merge in reversed(merges[:-1]):
        later = found.select(F.col("id").alias("into"), "component")
        found = merge.join(later, "into", "left").select(F.col("a").alias("id"), F.coalesce("component", "into").alias("component"))
    if len(merges) < SHUFFLED:
        return found
    found = stored(found, "found")
    smallest = stored(found.groupBy("component").agg(F.min("id").alias("smallest")), "smallest")
    return found.join(smallest, "component").select("id", F.col("smallest").alias("component"))


def _merged(links: DataFrame, number: int) -> DataFrame:
    """For each id, the first in this round's order among itself and its
    neighbours: a, into."""

    def place(name: str) -> Column:
        return F.col(name) if number % SHUFFLED else F.xxhash64(F.lit(number), name)

    both = links.union(links.select("b", "a")).withColumn("place", place("b"))
    first = both.groupBy("a").agg(F.min_by("b", "place").alias("b"), F.min("place").alias("place"))
    return first.select("a", F.when(place("a") < F.col("place"), F.col("a")).otherwise(F.col("b")).alias("into"))
