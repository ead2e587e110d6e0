"""Build a tokenized training mix from raw documents.

Each stage takes a Spark session, the previous stage's output, and the input table directory. All stages except the
last return the ``documents`` schema. To run the full pipeline: ``spark-submit corpus_pipeline.py TABLES OUTPUT``.

Every stage processes texts without truncation, drops extra columns regardless of name, and accepts empty input.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logwharf.llm.bpe import ByteBpe, with_round_trip
from logwharf.llm.columns import text_or_empty
from logwharf.llm.language_id import filter_by_language_score, learn_profiles
from logwharf.llm.line_dedup import dedup_lines
from logwharf.llm.mixing import (
    assign_cyclic_weights,
    compute_document_sizes,
    mix_sources,
    plan_mix,
)
from logwharf.llm.near_dedup import drop_near_duplicates
from logwharf.llm.queries import BPE_FILE, SOURCE_WEIGHTS, get_tokenizer_path
from logwharf.session import build_session
from logwharf.sources.tables import Tables
from logwharf.sources.workspace import materialize, write_table

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Learn language profiles from the labelled documents and drop documents that match no profile.

    Null texts and texts without letters are dropped. A null ``lang`` is filled with the predicted language, with ties
    resolved to the first language. Duplicate rows get the same score, so they are all kept or all dropped.
    """
    return filter_by_language_score(docs.select(DOCUMENT_COLUMNS), learn_profiles(docs))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines across documents, keeping each line only in the first document that contains it.

    All rows are returned with updated ``text`` and ``n_chars``; null text becomes an empty string. Rows with the same
    id count as one document, so duplicate rows are not deduplicated against each other.
    """
    deduped_df = dedup_lines(docs.select(DOCUMENT_COLUMNS))
    return deduped_df.withColumn("n_chars", F.length("text").cast("long")).select(
        DOCUMENT_COLUMNS
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document in each cluster of exact and near duplicates. Null and blank texts form one cluster.

    Among rows with the same id, including duplicate rows, one with the longest text is kept. All rows with a null id
    are kept.
    """
    return drop_near_duplicates(docs.select(DOCUMENT_COLUMNS))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document 0, 1 or 2 times to match the target source weights. Upsampled rows keep their id.

    A null source is treated as its own source, and null text has zero words. Rows with the same id are sampled together.
    """
    sizes_df = compute_document_sizes(docs)
    return mix_sources(
        docs.select(DOCUMENT_COLUMNS),
        plan_mix(sizes_df, assign_cyclic_weights(sizes_df, SOURCE_WEIGHTS)),
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each row's text as BPE token ids and check that they decode back to the original text.

    Null or empty text produces no tokens. Duplicate rows are preserved. When merges tie, the leftmost is applied first.
    """
    encoded_df = with_round_trip(
        docs.select(DOCUMENT_COLUMNS), ByteBpe.load(get_tokenizer_path(BPE_FILE))
    )
    return encoded_df.select(
        *("doc_id", "lang", "source", "token_ids"),
        F.size("token_ids").cast("long").alias("n_tokens"),
        (F.col("decoded_text") == text_or_empty()).alias("round_trips"),
    )


STAGES = [
    ("language_id", identify_languages),
    ("line_dedup", drop_repeated_lines),
    ("near_dedup", drop_near_copies),
    ("source_mixing", mix_to_weights),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output in the shared directory.

    Extra columns are dropped, and every stage accepts empty input.
    """
    docs = Tables(spark, sf_dir).read("documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn raw documents into a tokenized training mix."
    )
    parser.add_argument("tables", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="a new folder for the result")
    options = parser.parse_args()
    write_table(run(build_session("corpus pipeline"), options.tables), options.output)
