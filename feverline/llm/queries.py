"""Queries that run each corpus operator on a full table and return one summary row per document or result."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feverline.llm.compression_classifier import CompressionClassifier, train_classifier
from feverline.llm.language_model import score_documents
from feverline.llm.mixing import MixPlan, plan_mix
from feverline.llm.near_duplicates import SimilarityConfig, group_near_duplicates
from feverline.llm.neighbours import build_index, search_index
from feverline.llm.packing import pack_documents
from feverline.llm.quality_rules import apply_quality_rules
from feverline.llm.repeated_spans import find_repeats
from feverline.llm.token_files import read_token_files, write_token_files
from feverline.llm.warc import read_warc, write_warc
from feverline.sources import files
from feverline.sources.parquet import read_table
from feverline.sources.workspace import new_scratch_path

# Minimum predicted probability of good quality for a document to pass the classifier.
MIN_QUALITY = 0.3

# DuckDB SQL equivalent of ``warc_round_trip``, over a ``pages`` view.
WARC_RECORDS_SQL = """
WITH payloads AS (SELECT page_id, coalesce(html, '') AS payload FROM pages),
grouped AS (
    SELECT *, if(strlen(payload) >= 100, nullif(min(page_id) OVER (PARTITION BY payload), page_id), NULL) AS refers_to
    FROM payloads
)
SELECT
    page_id, strlen(payload) AS payload_bytes, sha256(payload) AS payload_digest,
    if(refers_to IS NULL, 'response', 'revisit') AS record_type, refers_to
FROM grouped
"""


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece in the packed 1,024-token training sequences."""
    return pack_for_training(read_corpus_table(spark, data_dir, "documents")).drop(
        "ids"
    )


def token_file_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write token files, read them back, and return each document's offset, length and checksum."""
    folder = new_scratch_path(spark, "token-files")
    write_token_files(
        read_corpus_table(spark, data_dir, "documents"),
        get_tokenizer_path("word_bpe_49k"),
        folder,
        end_id=1,
    )
    return read_token_files(spark, folder).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group, using 85% similarity on five-word shingles."""
    return group_near_duplicates(
        read_corpus_table(spark, data_dir, "documents"), SimilarityConfig(percent=85)
    )


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write WARC archives and read back each page's record. Digests are recomputed for stored payloads."""
    folder = new_scratch_path(spark, "warc")
    write_warc(read_corpus_table(spark, data_dir, "pages"), folder)
    header_digest = F.substring_index("payload_digest", ":", -1)
    return read_warc(spark, folder).select(
        "page_id",
        "payload_bytes",
        F.coalesce(F.sha2("payload", 256), header_digest).alias("payload_digest"),
        "record_type",
        F.col("refers_to_page").alias("refers_to"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each document's repeated spans of at least 400 bytes, with a digest of the remaining bytes."""
    removed_bytes = F.aggregate(
        "spans", F.lit(0).cast("long"), lambda acc, span: acc + span.end - span.begin
    )
    return find_repeats(
        read_corpus_table(spark, data_dir, "documents"), min_length=400
    ).select(
        "doc_id",
        "n_bytes",
        removed_bytes.alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the ten nearest neighbours of each vector whose id is divisible by 100."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    return search_index(
        build_index(embeddings), embeddings.filter(F.col("vec_id") % 100 == 0), k=10
    )


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's base statistics, its filter result, and the learned rule that rejects it, if any."""
    classified_df = apply_quality_rules(
        read_corpus_table(spark, data_dir, "documents"),
        read_corpus_table(spark, data_dir, "labels"),
    )
    count_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    return classified_df.select(
        "doc_id", *count_cols, "base_failed", "kept", "rejected_by"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of good quality. One of five folds is held out from training."""
    score = train_quality_classifier(spark, data_dir).score("text")
    docs = read_corpus_table(spark, data_dir, "documents")
    scored_df = docs.select(
        "doc_id", _in_fold(0, 5).alias("held_out"), score.alias("score")
    )
    return scored_df.withColumn(
        "predicted", (F.col("score") >= MIN_QUALITY).cast("int")
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log probability under a language model trained with one of seven folds held out."""
    return score_documents(
        read_corpus_table(spark, data_dir, "documents"), held_out=_in_fold(2, 7)
    )


def source_mix_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words the mix uses from each document, along with the target for its source."""
    return mix_for_training(read_corpus_table(spark, data_dir, "documents")).usage()


def train_quality_classifier(
    spark: SparkSession, data_dir: str
) -> CompressionClassifier:
    """Train the classifier on the labels in ``data_dir``, holding out one of five folds."""
    labels = read_corpus_table(spark, data_dir, "labels").filter(~_in_fold(0, 5))
    return train_classifier(read_corpus_table(spark, data_dir, "documents"), labels)


def mix_for_training(docs: DataFrame) -> MixPlan:
    """Plan a mix the size of the corpus, with source weights cycling 1, 2, 3 and at most three epochs per source."""
    return plan_mix(docs, weight=F.col("source_rank") % 3 + 1, budget=1.0, max_epochs=3)


def pack_for_training(docs: DataFrame) -> DataFrame:
    """Tokenise documents with byte-level BPE, terminate each with id 0, and pack them into 1,024-token sequences."""
    return pack_documents(
        docs, get_tokenizer_path("byte_bpe_50k"), capacity=1024, end_id=0
    )


def get_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer definition in a local folder, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], f"{name}.json")


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from ``data_dir``."""
    return read_table(spark, files.join(data_dir, f"{name}.parquet"))


def _in_fold(fold: int, n_folds: int) -> Column:
    """Test fold membership by CRC-32 of ``doc_id``, so other tools can reproduce the split. Null ids are in no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)
