"""Pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the input table directory. Its result is
materialized to shared storage, so losing an executor only requires recomputing part of one stage.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32, length

from rowtide.llm.exact_dedup import drop_exact_duplicates
from rowtide.llm.jobs import SEPARATOR_ID, SEQUENCE_TOKENS, read_corpus_table
from rowtide.llm.language import filter_by_language_score, train_language_model
from rowtide.llm.near_dedup import drop_near_duplicates
from rowtide.llm.packing import tokenize_and_split, pack_pieces
from rowtide.llm.pii import redact_pii, train_pii_tagger
from rowtide.llm.tokenization import load_codec
from rowtide.sources.scratch import working_tables, written

MIN_LANGUAGE_SCORE = 0.65


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a language classifier on the labelled documents, and drop texts with low confidence or no letters."""
    return filter_by_language_score(
        docs, train_language_model(docs), MIN_LANGUAGE_SCORE
    )


def remove_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by text, ignoring whitespace differences. Null text is treated as empty."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest `doc_id` in each cluster of near-duplicates.

    Documents are linked at 80% similarity of their five-word shingles. Texts without words are always kept.
    """
    return drop_near_duplicates(docs)


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders and recompute `n_chars`. No rows are dropped, and null text stays null."""
    redacted = redact_pii(docs, train_pii_tagger(docs))
    return (
        redacted.withColumn("n_chars", length("text").cast("long"))
        if "n_chars" in docs.columns
        else redacted
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids and sequence position. Null text is treated as empty."""
    chunks = tokenize_and_split(docs, load_codec(spark), SEQUENCE_TOKENS, SEPARATOR_ID)
    return pack_pieces(chunks.withColumn("ids_crc32", crc32("ids")), SEQUENCE_TOKENS)


STAGES = [
    ("language_id", filter_languages),
    ("exact_dedup", remove_copies),
    ("near_dedup", remove_near_copies),
    ("pii", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table. Only the final output is retained on shared storage."""
    docs = read_corpus_table(spark, sf_dir)
    with working_tables(spark) as materialize:
        for _, stage in STAGES[:-1]:
            docs = materialize(stage(spark, docs, sf_dir))
        _, last_stage = STAGES[-1]
        return written(last_stage(spark, docs, sf_dir))
