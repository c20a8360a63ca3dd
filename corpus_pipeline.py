"""From raw documents to packed training sequences.

Each stage takes what the one before it kept. The stages filter documents, and the last one packs the
token ids of those that are left.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemill.llm.exact_dedup import drop_exact_duplicates
from tidemill.llm.language_id import keep_known_languages, learn_languages
from tidemill.llm.packing import pack_documents
from tidemill.llm.simhash import drop_near_copies
from tidemill.llm.texts import read_corpus
from tidemill.session import scratch_path


def known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without letters or in no language that the labelled documents teach."""
    return keep_known_languages(docs, learn_languages(docs))


def distinct_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the latest document of each text."""
    return drop_exact_duplicates(docs, keep="largest")


def distinct_contents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return drop_near_copies(docs)


def training_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents' tokens into sequences of equal length."""
    return pack_documents(docs)


STAGES = [
    ("language id", known_languages),
    ("exact dedup", distinct_texts),
    ("near dedup", distinct_contents),
    ("packing", training_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a lake folder.

    The result of each stage but the last is written to the shared folder, so a lost executor costs no
    more than a part of one stage.
    """
    docs = read_corpus(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        path = scratch_path(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return STAGES[-1][1](spark, docs, sf_dir)
