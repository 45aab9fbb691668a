"""Learned quality rules: an ordered list of threshold conditions.

Sequential covering finds one rule at a time. A rule grows by the condition that
best separates the labelled junk it covers from good text, is cut back on labelled
rows set aside for that, and takes the rows it covers out before the next one is
sought. Every step is one grouped count over the labelled statistics.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import log2

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tomeworks.llm.text_statistics import RATIOS, text_statistics, with_ratios
from tomeworks.session import stored

#: Thresholds tried for each ratio, rules learned at most, conditions in a rule,
#: and the least share of junk among the rows that a rule covers.
CUTS, RULES, CONDITIONS, PRECISION = 32, 12, 4, 0.8


@dataclass(frozen=True)
class Condition:
    """``ratio`` lies above ``cut``, or not above it."""

    ratio: str
    above: bool
    cut: float

    def holds(self) -> Column:
        value = F.col(self.ratio)
        return F.coalesce(value > self.cut if self.above else value <= self.cut, F.lit(False))


Rule = tuple[Condition, ...]


def covers(rule: Rule) -> Column:
    found = F.lit(True)
    for condition in rule:
        found = found & condition.holds()
    return found


def _grow(rows: DataFrame, cuts: dict[str, list[float]]) -> Rule:
    rule: Rule = ()
    while len(rule) < CONDITIONS:
        slots = [F.struct(F.lit(name).alias("ratio"), _slot(name, cut).alias("slot")) for name, cut in cuts.items()]
        counts = rows.where(covers(rule)).select("junk", F.explode(F.array(*slots)).alias("at"))
        counts = counts.groupBy("at.ratio", "at.slot").agg(F.sum("junk").alias("junk"), F.count("*").alias("n")).collect()
        junk = sum(c.junk for c in counts) / len(cuts)
        n = sum(c.n for c in counts) / len(cuts)
        if not junk or junk == n:
            break
        best, gain = None, 0.0
        for name, cut in cuts.items():
            own = [c for c in counts if c.ratio == name]
            for k, threshold in enumerate(cut):
                for above in (False, True):
                    inside = [c for c in own if c.slot >= 0 and (c.slot > k) == above]
                    bad, all_ = sum(c.junk for c in inside), sum(c.n for c in inside)
                    gained = bad * (log2(bad / all_) - log2(junk / n)) if bad else 0.0
                    if gained > gain + 1e-9:
                        best, gain = Condition(name, above, threshold), gained
        if best is None:
            break
        rule += (best,)
    return rule


def _slot(name: str, cuts: list[float]) -> Column:
    """Number of thresholds below the value; -1 for null."""
    below = sum(((F.col(name) > cut).cast("int") for cut in cuts), F.lit(0))
    return F.coalesce(below, F.lit(-1))


def _prune(rows: DataFrame, rule: Rule) -> tuple[Rule, float]:
    """The beginning of the rule that does best on rows it was not grown on,
    and the share of junk it covers there."""
    parts = [rule[: k + 1] for k in range(len(rule))]
    sums = [F.sum(covers(p).cast("long") * x).alias(f"{n}{k}") for k, p in enumerate(parts) for n, x in (("bad", F.col("junk")), ("all", F.lit(1)))]
    found = rows.agg(*sums).first()
    scores = [((2 * (found[f"bad{k}"] or 0) - (found[f"all{k}"] or 0)) / ((found[f"all{k}"] or 0) + 1), k) for k in range(len(parts))]
    _, k = max(scores, key=lambda s: (s[0], -s[1]))
    return parts[k], (found[f"bad{k}"] or 0) / max(1, found[f"all{k}"] or 0)


def learn_rules(labelled: DataFrame) -> list[Rule]:
    """Rules for junk, most useful first, from rows with the columns of
    ``RATIOS``, doc_id and quality (1 good, 0 junk; rows without it say nothing).
    Without labels of both kinds there are none."""
    rows = labelled.where("quality IS NOT NULL").select("doc_id", (F.col("quality") == 0).cast("long").alias("junk"), *RATIOS)
    rows = stored(rows, "labelled")
    names = list(RATIOS)
    steps = [(k + 0.5) / CUTS for k in range(CUTS)]
    points = rows.approxQuantile(names, steps, 0.002)
    for kind in (0, 1):  # each kind's own spread, however rare it is
        more = rows.where(f"junk = {kind}").approxQuantile(names, steps[::4], 0.01)
        points = [[*a, *b] for a, b in zip(points, more, strict=True)]
    cuts = {name: sorted({float(p) for p in found}) for name, found in zip(names, points, strict=True)}
    cuts = {name: [(a + b) / 2 for a, b in zip(found, found[1:])] for name, found in cuts.items() if len(found) > 1}
    rules: list[Rule] = []
    apart = F.pmod(F.xxhash64("doc_id"), F.lit(3)) == 0
    while cuts and len(rules) < RULES:
        left = rows.where(~F.coalesce(decided(rules) >= 0, F.lit(False)))
        rule = _grow(left.where(~apart), cuts)
        if not rule:
            break
        rule, precision = _prune(left.where(apart), rule)
        if precision < PRECISION:
            break
        rules.append(rule)
    return rules


def decided(rules: list[Rule]) -> Column:
    """Number of the first rule that covers a row; null if none does."""
    found = F.lit(None).cast("int")
    for k, rule in reversed(list(enumerate(rules))):
        found = F.when(covers(rule), F.lit(k)).otherwise(found)
    return found


def rate_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """A verdict on every document of ``docs`` (doc_id, text), by rules learned
    from ``labels`` (doc_id, quality).

    Columns: doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    base_failed (fewer than 20 words, or over 30% of them in repeated windows),
    kept, rule (number of the learned rule that rejects the text, else null). Null,
    empty and very short texts fail the base rules. One row for each row of
    ``docs``; other columns of either table have no part in it."""
    base = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    measured = stored(with_ratios(text_statistics(docs)).withColumn("base_failed", base), "statistics")
    labelled = measured.where("NOT base_failed").join(labels.select("doc_id", "quality"), "doc_id")
    judged = measured.withColumn("rule", decided(learn_rules(labelled)))
    kept = ~F.col("base_failed") & F.col("rule").isNull()
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return judged.select("doc_id", *counts, "base_failed", kept.alias("kept"), "rule")


def good_documents(docs: DataFrame, verdicts: DataFrame) -> DataFrame:
    """``docs`` without those that ``verdicts`` reject. Rows without a doc_id
    cannot be told apart and stay."""
    return docs.join(verdicts.where("NOT kept").select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Rate every document of ``documents`` by rules learned from ``labels``."""
    return rate_quality(*(spark.read.parquet(f"{folder}/{name}.parquet") for name in ("documents", "labels")))
