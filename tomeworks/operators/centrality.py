"""How central each node of a weighted network is."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tomeworks.session import cut_lineage

#: Share of a node's score that it passes on along its links.
PASSED_ON = 0.85


def central_nodes(links: DataFrame, tolerance: float = 1e-5) -> DataFrame:
    """Solve score(t) = 0.15 / n + 0.85 * sum of score(u) * weight(u, t) / W(u)
    over the nodes u linked with t, where W(u) is the sum of u's weights.

    ``links`` has a row (a, b, weight) for each linked pair of nodes. Returns node
    and score; the scores add up to 1. Every round is a join and a grouping of
    stored tables. Since links lead both ways, the rounds can be combined
    (Chebyshev iteration), which needs about a third as many as plain repetition.
    They end once no score changes by more than ``tolerance`` of itself twice."""
    both = links.select("a", "b", "weight").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"), "weight"))
    both = cut_lineage(both.filter("weight > 0"))
    nodes = both.groupBy("a").agg(F.sum("weight").alias("total"))
    sums = nodes.agg(F.count("*").alias("n"), F.sum("total").alias("all")).first()
    if not sums.n:
        return nodes.select(F.col("a").alias("node"), F.lit(0.0).alias("score"))
    # Without the constant part, scores would be in proportion to the weights.
    state = cut_lineage(nodes.select("a", "total", (F.col("total") / sums["all"]).alias("score"), F.lit(0.0).alias("before")))
    step, calm = 1.0, 0
    while calm < 2:
        sent = both.join(state, "a").groupBy(F.col("b").alias("a")).agg(F.sum(F.col("score") * F.col("weight") / F.col("total")).alias("_sent"))
        plain = 0.15 / sums.n + PASSED_ON * F.col("_sent")
        score = F.col("before") + step * (plain - F.col("before"))
        state = cut_lineage(state.join(sent, "a").select("a", "total", score.alias("score"), F.col("score").alias("before")))
        change = state.agg(F.max(F.abs(F.col("score") - F.col("before")) / F.abs("score"))).first()[0]
        calm = calm + 1 if change <= tolerance else 0
        step = 1 / (1 - PASSED_ON**2 / 2) if step == 1.0 else 1 / (1 - PASSED_ON**2 * step / 4)
    return state.select(F.col("a").alias("node"), "score")
