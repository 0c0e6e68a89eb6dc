"""The corpus operators as jobs: each reads its whole table below `data_dir`
and returns its full result."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from punctual.llm import (
    alignment,
    exact_dedup,
    language_id,
    language_model,
    licences,
    main_text,
    manifest,
    near_dedup,
    packing,
    passages,
    quality,
    repeated_strings,
    source_mixing,
)
from punctual.llm.tables import read_documents, read_labels, read_pages


def temperature_mixing(spark: SparkSession, data_dir: str) -> DataFrame:
    """The training mix of all sources, flattened towards equal weights."""
    return source_mixing.mix_sources(read_documents(spark, data_dir))


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the row that stands for its text."""
    return exact_dedup.exact_duplicates(read_documents(spark, data_dir))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as token pieces packed into sequences of 4096 ids."""
    return packing.pack_documents(read_documents(spark, data_dir))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's measures and whether the quality rules keep it."""
    return quality.quality_verdicts(read_documents(spark, data_dir), read_labels(spark, data_dir))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's language, learned from four fifths of the labels."""
    documents = read_documents(spark, data_dir)
    learning = documents.where(F.col("lang").isNotNull() & ~F.coalesce(language_id.held_out(), F.lit(True)))
    found = language_id.identify_languages(documents, language_id.learn_languages(learning))
    return found.select("doc_id", language_id.held_out().alias("held_out"), "lang_pred", "score")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The article text of every crawled page."""
    return main_text.main_texts(read_pages(spark, data_dir))


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licences that documents state or hold."""
    return licences.licence_matches(read_documents(spark, data_dir))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its group of near duplicates."""
    return near_dedup.near_duplicates(read_documents(spark, data_dir))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without passages that occur earlier."""
    return passages.without_repeated_passages(read_documents(spark, data_dir)).drop("kept_text")


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without strings that occur twice."""
    return repeated_strings.without_repeated_strings(read_documents(spark, data_dir)).drop("kept")


def dataset_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's digest and proof in the Merkle manifest of all sources.

    To show that proofs detect changes, the text of every fifth document is
    lower-cased before its root is worked out again."""
    values = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    lowered = F.translate("text", ascii_uppercase, ascii_lowercase)
    tampered = F.when(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, manifest.row_digest(*values, lowered))
    found = manifest.merkle_manifest(
        read_documents(spark, data_dir), manifest.row_digest(*values, F.col("text")), carried={"tampered": tampered}
    )
    folded = manifest.folded_root(F.coalesce("tampered", "leaf"), F.col("proof"))
    return found.select(
        "doc_id",
        "leaf",
        "subroot",
        "root",
        manifest.proof_digest(F.col("proof")).alias("proof_sha256"),
        folded.alias("folded_root"),
    ).withColumn("verified", F.col("folded_root") == F.col("root"))


def aligned_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """How a byte-level and a piece tokenizer cut every document alike."""
    return alignment.token_alignment(read_documents(spark, data_dir))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's log probability under a model of word pairs learned
    from nine tenths of them."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 10 == 0, F.lit(False))
    found = language_model.language_model_scores(read_documents(spark, data_dir), ~held_out)
    return found.select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )
