"""Document quality from the text and from where it was found.

The text gives evidence for good or junk: how much likelier each of its measures
is among labelled good texts. The site and the section within it give the prior.
Both priors are empirical Bayes estimates: a site with few documents is drawn
towards the rate of the whole corpus, a section towards that of its site, the more
so the less sites or sections differ from each other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tomeworks.llm.text_statistics import RATIOS, text_statistics, with_ratios
from tomeworks.session import stored

#: Value ranges of each ratio whose labelled rows are counted.
RANGES = 12


def text_evidence(measured: DataFrame, labels: DataFrame) -> tuple[Column, float, dict[str, Column]]:
    """An expression for the log odds that a text's ratios give, the share of good
    texts among the labelled ones, smoothed, and the columns that the expression
    needs. Without labels there is no evidence."""
    rows = measured.join(labels.where("quality IS NOT NULL").select("doc_id", "quality"), "doc_id").select("quality", *RATIOS)
    rows = stored(rows, "labelled")
    names = list(RATIOS)
    points = rows.approxQuantile(names, [k / RANGES for k in range(1, RANGES)], 0.005)
    junk = rows.where("quality = 0").approxQuantile(names, [k / 6 for k in range(1, 6)], 0.01)
    cuts = {name: sorted({*a, *b}) for name, a, b in zip(names, points, junk, strict=True)}

    def span(name: str) -> Column:
        return F.coalesce(sum(((F.col(name) > cut).cast("int") for cut in cuts[name]), F.lit(0)), F.lit(-1))

    at = F.explode(F.array(*[F.struct(F.lit(name).alias("ratio"), span(name).alias("span")) for name in names])).alias("at")
    good, n = F.sum((F.col("quality") == 1).cast("long")).alias("good"), F.count("*").alias("n")
    counts = rows.select("quality", at).groupBy("at.ratio", "at.span").agg(good, n).collect()
    total = sum(c.n for c in counts) / len(names)
    all_good = sum(c.good for c in counts) / len(names)
    odds = F.lit(0.0)
    for name in names:
        spans = {c.span: (c.good, c.n - c.good) for c in counts if c.ratio == name}
        case = F.lit(0.0)
        for k, (yes, no) in spans.items():
            ratio = (yes + 0.5) / (all_good + 1) / ((no + 0.5) / (total - all_good + 1))
            case = F.when(F.col(f"span_{name}") == k, F.log(F.lit(ratio))).otherwise(case)
        odds = odds + case
    return odds, (all_good + 1) / (total + 2), {f"span_{name}": span(name) for name in names}


def shrunken(groups: DataFrame, prior: Column) -> Column:
    """The rate of good documents in each row of ``groups`` (n, good), drawn
    towards ``prior``. The prior weighs as many documents as the spread of the
    rates between groups says (method of moments)."""
    rate = F.col("good") / F.col("n")
    spread = groups.select("n", rate.alias("rate"), prior.alias("prior")).where("n > 1").agg(
        (F.sum(F.expr("n * pow(rate - prior, 2)")) / F.sum("n")).alias("between"),
        (F.sum(F.expr("prior * (1 - prior)")) / F.sum("n")).alias("chance"),
        (F.sum(F.expr("n * prior * (1 - prior)")) / F.sum("n")).alias("whole"),
    ).first()
    real = max((spread.between or 0.0) - (spread.chance or 0.0), 1e-6)
    weight = min(max((spread.whole or 0.25) / real - 1, 1.0), 1e6)
    return (F.col("good") + F.lit(weight) * prior) / (F.col("n") + F.lit(weight))


def rate_sites(docs: DataFrame, labels: DataFrame, site: str = "source", section: str = "lang") -> DataFrame:
    """The probability that each document of ``docs`` (doc_id, text and the two
    named columns) is good, learned from ``labels`` (doc_id, quality).

    Columns: doc_id, text_odds (log odds by the text alone), site_rate,
    section_rate, score (0 to 1), kept (0.5 or more). A null site or section is
    one of its own. One row for each row of ``docs``. Without labels every text
    scores its prior of 0.5."""
    rows = docs.select("doc_id", F.coalesce(F.col(site).cast("string"), F.lit("")).alias("site"), F.coalesce(F.col(section).cast("string"), F.lit("")).alias("section"), "text")
    places = rows.withColumn("place", F.struct("doc_id", "site", "section"))
    measured = text_statistics(places.select(F.col("place").alias("doc_id"), "text"))
    measured = stored(with_ratios(measured).withColumn("place", F.col("doc_id")).select("place.*", *RATIOS), "statistics")
    odds, good, spans = text_evidence(measured, labels)
    measured = measured.withColumns(spans).withColumn("text_odds", odds).select("doc_id", "site", "section", "text_odds")
    alone = 1 / (1 + F.exp(-F.col("text_odds") - F.log(F.lit(good / (1 - good)))))
    sections = stored(measured.groupBy("site", "section").agg(F.count("*").alias("n"), F.sum(alone).alias("good")), "sections")
    sites = sections.groupBy("site").agg(F.sum("n").alias("n"), F.sum("good").alias("good"))
    sites = stored(sites.select("site", shrunken(sites, F.lit(good)).alias("site_rate")), "sites")
    within = sections.join(sites, "site")
    rates = stored(within.select("site", "section", "site_rate", shrunken(within, F.col("site_rate")).alias("section_rate")), "rates")
    prior = F.log(F.col("section_rate") / (1 - F.col("section_rate")))
    score = 1 / (1 + F.exp(-F.col("text_odds") - prior))
    rated = measured.join(rates, ["site", "section"]).withColumn("score", score)
    return rated.select("doc_id", "text_odds", "site_rate", "section_rate", "score", (F.col("score") >= 0.5).alias("kept"))


def site_quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Rate every document of ``documents`` by its text, source and language."""
    return rate_sites(*(spark.read.parquet(f"{folder}/{name}.parquet") for name in ("documents", "labels")))
