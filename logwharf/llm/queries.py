"""Corpus operators with production settings. Each query takes a Spark session and a folder of tables."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logwharf.llm.bpe import ByteBpe, with_round_trip
from logwharf.llm.columns import aggregate_for_skew_join, text_or_empty, with_lookup
from logwharf.llm.embedding_dedup import with_embedding_components
from logwharf.llm.language_id import learn_profiles, with_language
from logwharf.llm.line_dedup import dedup_lines
from logwharf.llm.mixing import (
    assign_cyclic_weights,
    compute_document_sizes,
    plan_mix,
    with_repeats,
)
from logwharf.llm.near_dedup import with_duplicate_clusters
from logwharf.llm.quality_rules import learn_quality_rules, with_quality_verdicts
from logwharf.llm.substring_dedup import dedup_substrings
from logwharf.llm.url_filter import (
    ALLOW,
    BLOCK,
    UrlRule,
    extract_page_links,
    create_rule_table,
    with_url_verdicts,
)
from logwharf.llm.vector_codes import is_encodable, learn_codebooks, with_codes
from logwharf.sources.tables import Tables
from logwharf.sources.workspace import materialize

SOURCE_WEIGHTS = (5, 2, 1)
BPE_FILE = "byte_bpe_50k.json"
PIECES_FILE = "piece_bpe_32k.model"
FOLDS = 5
URL_RULES = (
    UrlRule(BLOCK, "net", "/"),
    UrlRule(ALLOW, "example.net", "/en/"),
    UrlRule(BLOCK, "example.com", "/de/"),
    UrlRule(ALLOW, "org", "/fr/"),
)


def get_tokenizer_path(filename: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``TOKENIZER_DIR``."""
    if not (folder := folder or os.environ.get("TOKENIZER_DIR")):
        raise ValueError(f"set TOKENIZER_DIR to the folder that holds {filename}")
    return os.path.join(folder, filename)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the words sampled per document for a mix of 150% of the corpus, with at most two epochs per source."""
    sizes = compute_document_sizes(Tables(spark, folder).read("documents"))
    mixed = with_repeats(
        sizes, plan_mix(sizes, assign_cyclic_weights(sizes, SOURCE_WEIGHTS))
    )
    return mixed.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * repeats AS taken",
        "source",
        "repeats",
    )


def bpe_round_trip(
    spark: SparkSession, folder: str, tokenizer_folder: str | None = None
) -> DataFrame:
    """Return each document's BPE token count, with digests of its token ids and decoded text."""
    tokenizer = ByteBpe.load(get_tokenizer_path(BPE_FILE, tokenizer_folder))
    return with_round_trip(
        Tables(spark, folder).read("documents"), tokenizer
    ).selectExpr(
        "doc_id",
        "bigint(size(token_ids)) AS n_tokens",
        "sha2(array_join(CAST(token_ids AS array<string>), ','), 256) AS ids_sha256",
        "sha2(decoded_text, 256) AS decoded_sha256",
    )


def embedding_components(spark: SparkSession, folder: str) -> DataFrame:
    """Return each embedding's same-label link count (cosine threshold 0.93), connected component and ``kept`` flag."""
    vectors = Tables(spark, folder).read("embeddings")
    return with_embedding_components(vectors).select(
        "vec_id", "n_links", "component_id", "kept"
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's text with previously seen passages removed, along with the removed ranges."""
    docs = (
        Tables(spark, folder)
        .read("documents")
        .select("doc_id", "text", F.length(text_or_empty()).alias("before"))
    )
    deduped = dedup_substrings(docs)
    return deduped.selectExpr(
        "doc_id", "bigint(before - length(text)) AS n_removed_chars", "removed", "text"
    )


def predicted_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language, using profiles trained with one fifth of the documents held out."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % FOLDS == 0
    docs = Tables(spark, folder).read("documents").withColumn("held_out", held_out)
    predictions = with_language(docs, learn_profiles(docs.filter("NOT held_out")))
    return predictions.select("doc_id", "held_out", "lang_pred", "score")


def unigram_token_counts(
    spark: SparkSession, folder: str, tokenizer_folder: str | None = None
) -> DataFrame:
    """Count each document's tokens using unigram segmentation with the SentencePiece vocabulary."""
    # Import lazily because no other query needs this module's dependencies.
    from logwharf.llm.token_counts import UnigramVocabulary, with_token_counts

    vocabulary = UnigramVocabulary.load(
        get_tokenizer_path(PIECES_FILE, tokenizer_folder)
    )
    return with_token_counts(
        Tables(spark, folder).read("documents"), vocabulary
    ).select("doc_id", "n_tokens")


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each page as allowed or blocked by its own rule, falling back to the rules of its aliases."""
    pages = Tables(spark, folder).read("pages")
    classified = with_url_verdicts(
        pages.select("page_id", "url"),
        create_rule_table(spark, URL_RULES),
        extract_page_links(pages),
    )
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "blocked_alias"
    )


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's lines dropped as duplicates of an earlier document's, and hash the remaining text."""
    deduped = dedup_lines(Tables(spark, folder).read("documents"))
    return deduped.selectExpr(
        "doc_id", "n_lines", "n_dropped", "sha2(text, 256) AS kept_sha256"
    )


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's near-duplicate cluster and whether it is kept as the cluster's representative."""
    return with_duplicate_clusters(Tables(spark, folder).read("documents")).select(
        "doc_id", "class_id", "kept"
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's base statistics and its verdict under the base rules and those learned from ``labels``."""
    tables = Tables(spark, folder)
    docs = tables.read("documents")
    classified = with_quality_verdicts(
        docs, learn_quality_rules(docs, tables.read("labels"))
    )
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return classified.select("doc_id", *count_cols, "base_failed", "kept", "rule")


def embedding_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Return each finite embedding's code, error, per-label error sum (null on int64 overflow) and codebook digest."""
    vectors = Tables(spark, folder).read("embeddings").filter(is_encodable())
    codebooks = learn_codebooks(vectors)
    encoded = materialize(
        with_codes(vectors, codebooks).select("vec_id", "label", "code", "error")
    )
    label_errors = aggregate_for_skew_join(encoded, ["label"], total=F.try_sum("error"))
    joined = with_lookup(
        encoded,
        label_errors,
        {"label": F.col("label")},
        lambda row: {"label_error": row["total"]},
    )
    digest = hashlib.sha256(
        ",".join(map(str, codebooks.components.flat)).encode()
    ).hexdigest()
    code = F.lower(F.hex("code")).alias("code")
    return joined.select(
        "vec_id", code, "error", "label_error", F.lit(digest).alias("codebooks_sha256")
    )
