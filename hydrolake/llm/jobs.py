"""The corpus operators applied to the tables of a data folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hydrolake.llm import (
    decontamination,
    exact_dedup,
    filter_audit,
    language_id,
    main_text,
    mixing,
    secrets,
    simhash,
    substring_dedup,
    token_counts,
    toxicity,
    warc,
)
from hydrolake.llm.text import fold

TOXICITY_FOLDS = 5
LANGUAGE_FOLDS = 4
LANGUAGE_HELD_OUT = 2
TOKEN_LIMIT = 2048
MAX_EPOCHS = 2.0
NEAR_WORDS = 12


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def page_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives and return what reading them back gives.

    Columns: page_id, payload_bytes, payload_digest, record_type, refers_to, url.
    """
    pages = _table(spark, data_dir, "pages")
    folder = warc.archive_folder(pages)
    records = warc.read_archives(warc.write_archives(pages, folder), folder)
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url")


def toxicity_training_labels(labels: DataFrame) -> DataFrame:
    """The labels that may be learned from; the rest is held out for measuring."""
    return labels.where(fold(F.col("doc_id"), TOXICITY_FOLDS) != 0)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document: doc_id, held_out, score, predicted, evidence."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    model = toxicity.train(docs, toxicity_training_labels(_table(spark, data_dir, "labels")))
    return toxicity.with_toxicity(docs, model).select(
        "doc_id", (fold(F.col("doc_id"), TOXICITY_FOLDS) == 0).alias("held_out"), "score", "predicted", "evidence"
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of identical documents, the largest doc_id of each staying."""
    return exact_dedup.exact_duplicates(_table(spark, data_dir, "documents"), keep="largest")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages that stand in several documents or several times in one."""
    return substring_dedup.repeated_passages(_table(spark, data_dir, "documents"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint of every document and the group of near copies it belongs to."""
    return simhash.near_duplicates(_table(spark, data_dir, "documents"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document repeats benchmark items.

    Columns: doc_id, n_words, n_hit, n_items, items_sha256, contaminated,
    items, and ``near_items``: items whose words stand close together but not
    as they are written.
    """
    documents, items = _table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark")
    found = decontamination.contamination(documents, items, slack=NEAR_WORDS)
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        decontamination.items_digest(F.col("items")).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        "items",
        "near_items",
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document: doc_id, held_out, lang_pred, score."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    held_out = fold(F.col("doc_id"), LANGUAGE_FOLDS) == LANGUAGE_HELD_OUT
    model = language_id.train(docs.where(~held_out))
    return language_id.predict(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count of every document and whether it exceeds one context window.

    The vocabulary file lies in the folder that ``TOKENIZER_DIR`` names.
    """
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    counts = token_counts.token_counts(_table(spark, data_dir, "documents"), vocabulary)
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training order over all documents with small sources read up to twice.

    Columns: doc_id, source, epoch, block, rank.
    """
    docs = _table(spark, data_dir, "documents").select("doc_id", "source", "text")
    return mixing.mix_sources(docs, max_epochs=MAX_EPOCHS).drop("text")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credential-like spans per document, with the number that look live.

    Columns: doc_id, n_assign, n_access, n_hex, base_sha256, spans, n_live,
    n_shared, and in how many documents (``repositories``) and sources
    (``owners``) the document's most copied value stands.
    """
    found = secrets.scan_secrets(_table(spark, data_dir, "documents"))
    of_kind = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    written = secrets.spans_text(F.col("spans"))
    return found.select(
        "doc_id",
        of_kind("assign").alias("n_assign"),
        of_kind("access").alias("n_access"),
        of_kind("hex").alias("n_hex"),
        F.sha2(written.cast("binary"), 256).alias("base_sha256"),
        written.alias("spans"),
        F.size(F.filter("spans", lambda s: s["live"])).cast("long").alias("n_live"),
        F.size(F.filter("spans", lambda s: ~s["live"])).cast("long").alias("n_shared"),
        *(F.coalesce(F.array_max(F.col(f"spans.{n}")), F.lit(0)).alias(n) for n in ("repositories", "owners")),
    )


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """What five quality filters remove from the documents of each language, in every order."""
    return filter_audit.filter_interactions(_table(spark, data_dir, "documents"), _table(spark, data_dir, "labels"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page, without menus, notices, comments and the like: page_id, url, text, n_chars."""
    pages = _table(spark, data_dir, "pages").select("page_id", "url", "html")
    return main_text.extract_main_text(pages).withColumn("n_chars", F.char_length("text").cast("long"))
