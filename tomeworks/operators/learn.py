"""Text classification over term counts, as joins and aggregations.

A nearest-centroid (Rocchio) classifier: training units become unit-length
TF-IDF vectors, each class's centroid is their normalised sum, and a unit is
labelled by the centroid with the largest cosine. Training and scoring are
shuffles keyed by term, by unit and by class, so neither the vocabulary nor
any unit has to fit in one task, and the model is a table of one row per
class and term.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tomeworks.session import cut_lineage


class CentroidModel:
    """Nearest-centroid text classifier on TF-IDF vectors (cosine).

    ``idf`` is (term, idf) from the training units; ``centroids`` is
    (cls, label, term, weight), one unit-length centroid per class. A class
    is a label or a finer group of it (for example genre within language),
    so one label may own several centroids. Scoring joins a unit's term
    weights with the centroids on term, at most one row per class and term,
    and sums: no pair of units is ever formed."""

    def __init__(self, idf: DataFrame, centroids: DataFrame, fallback: DataFrame):
        self.idf = idf
        self.centroids = centroids
        self.fallback = fallback

    def save(self, path: str) -> None:
        self.idf.write.mode("overwrite").parquet(f"{path}/idf")
        self.centroids.write.mode("overwrite").parquet(f"{path}/centroids")
        self.fallback.write.mode("overwrite").parquet(f"{path}/fallback")

    @classmethod
    def load(cls, spark, path: str) -> "CentroidModel":
        return cls(
            spark.read.parquet(f"{path}/idf"),
            spark.read.parquet(f"{path}/centroids"),
            spark.read.parquet(f"{path}/fallback"),
        )

    def predict(self, counts: DataFrame, key: str) -> DataFrame:
        """Label of the most similar centroid per unit of ``counts`` (key,
        term, n); ties go to the smaller label. A unit none of whose terms
        was seen in training gets the most common training label.
        Columns: key, label."""
        weights = counts.join(self.idf, "term").select(key, "term", (F.col("n") * F.col("idf")).alias("w"))
        sims = (
            weights.join(self.centroids, "term")
            .groupBy(key, "cls", "label")
            .agg(F.sum(F.col("w") * F.col("weight")).alias("_s"))
        )
        best = sims.groupBy(key).agg(F.min(F.struct((-F.col("_s")).alias("_neg"), "label")).alias("_b"))
        units = counts.select(key).distinct()
        majority = self.fallback.select("label").scalar()
        return units.join(best, key, "left").select(key, F.coalesce(F.col("_b.label"), majority).alias("label"))


#: Terms that tell subjects apart: in at least so many training units, and in at
#: most so large a share of them (or ten units, where there are few).
LEAST_UNITS, MOST_SHARE = 3, 0.15


def train_centroids(
    counts: DataFrame, labels: DataFrame, key: str, group: list[str] | None = None, by_subject: bool = False
) -> CentroidModel:
    """Fit on ``counts`` (key, term, n) of the units in ``labels`` (key,
    label, and the ``group`` columns that split a label into classes). With
    ``by_subject``, neither rare terms (names, misprints) nor common ones take part."""
    group = group or []
    rows = counts.join(labels, key)
    units = labels.join(counts.select(key).distinct(), key)
    n_train = units.agg(F.count("*")).scalar()
    df = rows.groupBy("term").agg(F.count("*").alias("_df"))
    if by_subject:
        df = df.filter((F.col("_df") >= LEAST_UNITS) & (F.col("_df") <= F.greatest(F.lit(10.0), MOST_SHARE * n_train)))
    idf = df.select(
        "term", F.log(n_train / F.col("_df")).alias("idf")
    )
    idf = cut_lineage(idf)
    v = rows.join(idf, "term").withColumn("v", F.col("n") * F.col("idf"))
    norms = v.groupBy(key).agg(F.sqrt(F.sum(F.col("v") * F.col("v"))).alias("_norm"))
    cls = F.concat_ws("|", F.col("label"), *[F.coalesce(F.col(g).cast("string"), F.lit("")) for g in group])
    unit = v.join(norms, key).filter(F.col("_norm") > 0).select(
        cls.alias("cls"), "label", "term", (F.col("v") / F.col("_norm")).alias("u")
    )
    sums = unit.groupBy("cls", "label", "term").agg(F.sum("u").alias("c"))
    lengths = sums.groupBy("cls").agg(F.sqrt(F.sum(F.col("c") * F.col("c"))).alias("_len"))
    centroids = sums.join(lengths, "cls").filter(F.col("_len") > 0).select(
        "cls", "label", "term", (F.col("c") / F.col("_len")).alias("weight")
    )
    fallback = units.groupBy("label").agg(F.count("*").alias("_n")).orderBy(F.desc("_n"), "label").limit(1)
    return CentroidModel(idf, centroids, fallback.select("label"))
