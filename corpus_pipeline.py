"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes all rows of ``docs``. Every stage except the last preserves
the input columns, including any extra ones. Empty input produces empty output at every stage.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feverline.llm.near_duplicates import SimilarityConfig, drop_near_duplicates
from feverline.llm.queries import (
    MIN_QUALITY,
    read_corpus_table,
    mix_for_training,
    pack_for_training,
    train_quality_classifier,
)
from feverline.llm.repeated_spans import remove_repeats
from feverline.llm.storage import stage

# Low enough to catch any fifty-word passage, but high enough to ignore shared headings and licence lines.
MIN_PASSAGE_BYTES = 200


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out low-quality rows using a classifier trained on the labelled documents in ``sf_dir``.

    The score depends only on the text, so duplicate rows are kept or dropped together. Null text is scored as empty.
    """
    return docs.filter(
        train_quality_classifier(spark, sf_dir).score("text") >= MIN_QUALITY
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate texts that share 80% of their five-word shingles, keeping the smallest id in each cluster.

    Null ids sort last and duplicate rows are kept once. Null texts and texts without words are never clustered.
    """
    return drop_near_duplicates(docs, SimilarityConfig(percent=80, shingle_words=5))


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove every occurrence of a repeated passage. Rows are kept even if left empty, and null text stays null."""
    return _update_char_counts(remove_repeats(docs, min_length=MIN_PASSAGE_BYTES))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample each source, including null, to its target share of words. Texts without words are dropped."""
    return _update_char_counts(mix_for_training(docs).apply_to(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise every row, including duplicates, and return the token segments with their sequence positions.

    Null or empty text produces only the end-of-text token.
    """
    return pack_for_training(docs)


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("near_dedup", keep_one_of_each_group),
    ("suffix_array_dedup", cut_repeated_passages),
    ("source_mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, writing each result to shared storage and reading it back."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for stage_name, transform in STAGES:
        docs = stage(transform(spark, docs, sf_dir), stage_name)
    return docs


def _update_char_counts(docs: DataFrame) -> DataFrame:
    """Recompute ``n_chars``, if present, after the text has been modified."""
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn(
        "n_chars",
        F.coalesce(F.length("text").cast(docs.schema["n_chars"].dataType), "n_chars"),
    )
