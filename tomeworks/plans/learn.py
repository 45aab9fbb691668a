"""Genre and language of uncatalogued books, learned from catalogued ones.

A book's text is all of its current files; its features are its keyword
terms' TF-IDF weights. The model is a nearest-centroid classifier (see
``tomeworks.operators.learn``): one centroid per label, or for genre one per
genre and catalog language, because the invented vocabularies that mark a
genre differ between languages. It is stored as tables under the given
folder and read back for prediction.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tomeworks.operators import tfidf
from tomeworks.operators.learn import CentroidModel, train_centroids
from tomeworks.plans.context import DEFAULT_PUNCT_SET, Library
from tomeworks.session import cut_lineage, fresh_dir


def book_term_counts(lib: Library, punct_set: str = DEFAULT_PUNCT_SET) -> DataFrame:
    """Keyword-term counts per book: book_id, term, n."""
    docs = lib.corpus.filter(F.col("book_id").isNotNull())
    tf = tfidf.term_freq(lib.terms(punct_set, docs=docs, key="book_id"), "book_id")
    return cut_lineage(tf.select("book_id", "term", F.col("tf").alias("n")))


def classify_books(
    spark: SparkSession,
    folder: str,
    label: str,
    group: list[str] | None = None,
    model_dir: str | None = None,
    predictions_dir: str | None = None,
    punct_set: str = DEFAULT_PUNCT_SET,
) -> DataFrame:
    """Train on books whose catalog ``label`` is known (one centroid per
    label and ``group`` value), store the model, and predict ``label`` for
    every book with text whose label is null. Columns: book_id, ``label``."""
    lib = Library(spark, folder)
    counts = book_term_counts(lib, punct_set)
    catalog = lib.tables.book_catalog.select("book_id", F.col(label).alias("label"), *(group or []))
    known = catalog.filter(F.col("label").isNotNull())
    model = train_centroids(counts, known, "book_id", group, by_subject=label == "genre")
    model_dir = model_dir or fresh_dir(spark, f"{label}-model")
    model.save(model_dir)
    stored = CentroidModel.load(spark, model_dir)
    unknown = catalog.filter(F.col("label").isNull()).select("book_id")
    todo = counts.join(unknown, "book_id", "left_semi")
    predicted = stored.predict(todo, "book_id").select("book_id", F.col("label").alias(label))
    if predictions_dir:
        predicted.write.mode("overwrite").parquet(predictions_dir)
        return spark.read.parquet(predictions_dir)
    return predicted


def genre_classifier(spark: SparkSession, folder: str, model_dir: str | None = None) -> DataFrame:
    """Predicted genre of every uncatalogued-genre book that has text."""
    return classify_books(spark, folder, "genre", ["lang"], model_dir)


def language_identifier(spark: SparkSession, folder: str, model_dir: str | None = None) -> DataFrame:
    """Predicted language of every book without a catalog language."""
    return classify_books(spark, folder, "lang", None, model_dir)


def shelf_language_mismatch(
    spark: SparkSession, folder: str, model_dir: str | None = None, punct_set: str = DEFAULT_PUNCT_SET
) -> DataFrame:
    """Current documents whose own text is in another language than their shelf,
    by the model that also identifies the language of books."""
    lib = Library(spark, folder)
    known = lib.tables.book_catalog.where("lang IS NOT NULL").select("book_id", F.col("lang").alias("label"))
    model = train_centroids(book_term_counts(lib, punct_set), known, "book_id")
    model_dir = model_dir or fresh_dir(spark, "lang-model")
    model.save(model_dir)
    counts = lib.shared_tf(punct_set).select("doc_id", "term", F.col("tf").alias("n"))
    predicted = CentroidModel.load(spark, model_dir).predict(counts, "doc_id")
    shelves = lib.tables.shelves.select("shelf_id", F.col("lang").alias("shelf_lang"))
    docs = lib.corpus.select("doc_id", "shelf_id").join(shelves, "shelf_id").join(predicted, "doc_id")
    return docs.where("label != shelf_lang").select("doc_id", "shelf_id", "shelf_lang", F.col("label").alias("predicted_lang"))
