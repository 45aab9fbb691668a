"""From raw documents to token ids: the stages that prepare a training corpus.

Each stage reads what the one before it kept, as a Parquet table. All but the last
return documents; the last one returns what the tokenizer makes of them.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tomeworks.llm.lexicon import encode_words
from tomeworks.llm.near_duplicates import near_duplicates, one_of_each
from tomeworks.llm.passages import clean_documents, contamination
from tomeworks.llm.quality_rules import good_documents, rate_quality
from tomeworks.llm.repeated_lines import repeated_lines, without_repeated_lines
from tomeworks.session import stored


def drop_junk(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Without the documents that fail the quality rules learned from ``labels``."""
    return good_documents(docs, rate_quality(docs, spark.read.parquet(f"{sf_dir}/labels.parquet")))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """With one line of each group of lines that are alike."""
    return without_repeated_lines(docs, repeated_lines(docs))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """With one document of each group that shares most of its five-word runs."""
    return one_of_each(docs, near_duplicates(docs))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Without the documents that hold a passage of ``benchmark``."""
    return clean_documents(docs, contamination(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet")))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token counts and digests of the ids and of the text decoded from them."""
    return encode_words(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality rules", drop_junk),
    ("line deduplication", drop_repeated_lines),
    ("near-duplicate join", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("tokenization", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` in ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
