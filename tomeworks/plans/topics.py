"""The topics that run through the corpus."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tomeworks.operators.topics import TopicModel, learn_topics
from tomeworks.plans.context import DEFAULT_PUNCT_SET, Library
from tomeworks.session import fresh_dir


def corpus_topics(
    spark: SparkSession, folder: str, k: int = 24, model_dir: str | None = None, punct_set: str = DEFAULT_PUNCT_SET
) -> DataFrame:
    """Learn ``k`` topics from the terms of all current documents and tell which
    topic each document is mainly about. The model and each topic's heaviest terms
    are stored under ``model_dir``. Columns: doc_id, topic, share."""
    tf = Library(spark, folder).shared_tf(punct_set)
    model_dir = model_dir or fresh_dir(spark, "topics")
    learn_topics(tf, k).save(spark, model_dir)
    return TopicModel.load(spark, model_dir).main_topics(tf)
