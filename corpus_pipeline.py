"""From raw documents to training pieces: filter, de-duplicate, decontaminate, redact, encode.

``STAGES`` names the steps in order. Each takes (spark, docs, data_dir) and returns a table that can be
written and read again before the next step; all but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm import decontamination, near_duplicates, personal_data, quality, subword
from tarmac.llm.queries import vocabulary_file
from tarmac.session import fresh_folder
from tarmac.sources.tables import read_table


def keep_good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    model = quality.learn_quality(docs, read_table(spark, data_dir, "labels", ["doc_id", "quality"]))
    scored = quality.score_quality(docs.select(F.struct("*").alias("row"), "text", "source", "lang", "n_chars"), model)
    return scored.filter("quality >= 0.5").select("row.*")


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group that shares 80 % of its five-word shingles."""
    return near_duplicates.without_near_duplicates(docs, percent=80)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark passage, exact or slightly edited."""
    return decontamination.without_passages(docs, read_table(spark, data_dir, "benchmark", ["item_id", "text"]))


def redact_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace personal data by its kind and bring the text's length up to date."""
    redacted = personal_data.redact(docs)
    return redacted.withColumn("n_chars", F.coalesce(F.length("text").cast("long"), "n_chars"))


def encode_pieces(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Encode every text into vocabulary pieces."""
    return subword.encode_texts(docs.select("doc_id", "text"), vocabulary_file()).select("doc_id", "piece_ids")


STAGES = [
    ("quality", keep_good_quality),
    ("near duplicates", keep_one_of_near_duplicates),
    ("benchmark leaks", drop_benchmark_leaks),
    ("personal data", redact_personal_data),
    ("pieces", encode_pieces),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, writing each one's result below the shared checkpoint folder."""
    folder = fresh_folder(spark, "corpus")
    docs = read_table(spark, data_dir, "documents")
    for place, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{place}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
