"""From raw documents to token ids: filter, de-duplicate, decontaminate, redact, encode.

Run with ``spark-submit corpus_pipeline.py DATA_DIR OUTPUT`` on a folder with
the tables ``documents``, ``labels`` and ``benchmark``. Each stage works on all
that the one before kept; its result is written to the shared folder, so a
stage that fails starts again from stored rows.
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadflow.llm import byte_bpe, decontamination, near_duplicates, personal_data, quality_rules
from leadflow.sources.store import TableStore


def _stage(spark: SparkSession, data_dir: str):
    store = TableStore.for_input(spark, data_dir, area="corpus")
    return store.stage


def apply_quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that a quality rule rejects."""
    measured = quality_rules.measure_text(docs.select("doc_id", "lang", "text")).drop("text")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    labelled = quality_rules.with_labels(measured, labels)
    cutoffs = quality_rules.select_cutoffs(labelled, F.col("quality") == 1)
    return quality_rules.keep_passing(docs, _stage(spark, data_dir)(cutoffs, "quality_cutoffs"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return near_duplicates.keep_one_of_each(docs, _stage(spark, data_dir))


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that benchmark passages make up a twentieth of, or more."""
    return decontamination.remove_contaminated(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def redact_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace personal data by marks such as ``[EMAIL]``."""
    redacted = personal_data.redact_personal_data(docs, personal_data.fit_spans(docs))
    if "n_chars" not in docs.columns:
        return redacted
    return redacted.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def encode_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of each text, as packed little-endian unsigned 32-bit integers."""
    encoded = byte_bpe.encode_texts(docs.select("doc_id", "lang", "source", "text"), byte_bpe.rank_file(spark))
    return encoded.select("doc_id", "lang", "source", byte_bpe.n_tokens().alias("n_tokens"), "token_ids")


STAGES = [
    ("quality rules", apply_quality_rules),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("personal data", redact_personal_data),
    ("token ids", encode_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of a data folder."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, function in STAGES:
        docs = _stage(spark, data_dir)(function(spark, docs, data_dir), name.replace(" ", "_"))
    return docs


if __name__ == "__main__":
    run(SparkSession.builder.getOrCreate(), sys.argv[1]).write.parquet(sys.argv[2])
