"""The corpus pipeline: from raw documents to a mixed training corpus.

Each stage takes the documents that the one before kept, written as Parquet in between, and returns
a table with the same columns; the last returns the mix in pieces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridimpact.llm import dart_minhash, decontamination, language_bitmask, repeated_lines, source_mixing
from gridimpact.llm.text import use_small_batches
from gridimpact.session import fresh_dir

LEAST_LANGUAGE_SHARE = 0.2
"""A text is in no known language if its best one contains less than this share of its n-grams."""


def _measured(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in one of the languages that the labelled ones are in; the rest go, as do those without letters.

    A text with letters that is too short for an n-gram tells no language and stays. If no document
    has a language to learn from, all stay.
    """
    model = language_bitmask.learn_languages(docs)
    if not model.languages:
        return docs
    found = language_bitmask.identify(docs, model)
    # An n-gram may take in the text's end, which counts as one byte.
    too_short = F.octet_length(F.trim(F.regexp_replace("text", r"[ \t-\r]+", " "))) + 1 < language_bitmask.GRAM
    known = (F.col("lang_pred") != language_bitmask.UNDETERMINED) & ((F.col("lang_score") >= LEAST_LANGUAGE_SHARE) | too_short)
    return found.where(known).select(*docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without the lines that an earlier one holds."""
    return _measured(repeated_lines.drop_repeated_lines(docs)).select(*docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of every group of near duplicates."""
    kept = dart_minhash.near_duplicates(docs).where("kept").select("doc_id")
    return docs.join(kept, "doc_id", "left_semi").select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no passage of the benchmark."""
    return decontamination.drop_leaks(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The mix by source weights: pieces of documents with their text, in order of ``slot`` and ``place``."""
    return _measured(source_mixing.mixed_texts(docs))


STAGES = [
    ("language", keep_known_languages),
    ("lines", drop_repeated_lines),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark", drop_benchmark_leaks),
    ("mix", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, each written to the shared folder and read again."""
    folder = fresh_dir(spark, "corpus")
    docs = use_small_batches(spark).read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
