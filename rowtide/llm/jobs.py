"""Jobs that run each corpus operator on a full input table, given a Spark session and a data directory.

The jobs output digests instead of texts and token ids, so that runs can be compared and audited cheaply.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import crc32, explode, expr, lit, octet_length, sha2

from rowtide.llm import secret_scan
from rowtide.llm.columns import text_or_empty
from rowtide.llm.exact_dedup import mark_exact_duplicates
from rowtide.llm.language import identify_languages, train_language_model
from rowtide.llm.near_dedup import mark_near_duplicates
from rowtide.llm.neighbours import find_nearest_neighbours
from rowtide.llm.packing import tokenize_and_split, pack_pieces
from rowtide.llm.pii import find_pii, train_pii_tagger
from rowtide.llm.pii_rules import RULE_KINDS
from rowtide.llm.sharding import assign_shards
from rowtide.llm.sketches import SimilaritySettings
from rowtide.llm.tokenization import load_codec, round_trip, with_lexicon
from rowtide.llm.url_filter import ALLOW, BLOCK, apply_url_rules
from rowtide.sources.tables import table_path

# Default crawl policy for `url_verdicts`.
URL_RULES = (
    ("net/", BLOCK),
    ("example.net/en/", ALLOW),
    ("example.com/de/", BLOCK),
    ("org/fr/", ALLOW),
)

# Training sequence length and the end-of-document token id.
SEQUENCE_TOKENS = 1024
SEPARATOR_ID = 2


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read the Parquet table `name` without enforcing a schema."""
    return spark.read.parquet(table_path(data_dir, name))


def _build_span_report(
    detections: DataFrame, spans_col: str, by_rule: Column, kinds: Sequence[str]
) -> DataFrame:
    """Report per-kind counts and a digest of the `by_rule` spans, plus all spans in `spans_col` as a string."""

    def format_spans(column: str) -> Column:
        return expr(
            f"array_join(transform({column}, span -> concat_ws(':', span.kind, span.start, span.end)), ',')"
        )

    return detections.select("doc_id", spans_col, by_rule.alias("by_rule")).select(
        "doc_id",
        *(
            expr(
                f"bigint(size(filter(by_rule, span -> span.kind = '{kind}'))) AS n_{kind}"
            )
            for kind in kinds
        ),
        sha2(format_spans("by_rule"), 256).alias("base_sha256"),
        format_spans(spans_col).alias("spans"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicates by transitively linking documents that share at least 85% of their three-word shingles."""
    return mark_near_duplicates(
        read_corpus_table(spark, data_dir),
        SimilaritySettings(shingle_words=3, threshold=0.85),
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report PII per document: counts of rule matches, and all spans detected by the rules or the model."""
    docs = read_corpus_table(spark, data_dir)
    detections = find_pii(docs, train_pii_tagger(docs))
    return _build_span_report(
        detections, "pii", expr("filter(pii, s -> s.by_rule)"), RULE_KINDS
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report secrets per document: counts of plaintext matches, and all spans, including encoded secrets."""
    detections = secret_scan.scan_secrets(read_corpus_table(spark, data_dir))
    return _build_span_report(
        detections,
        "secrets",
        expr("filter(secrets, s -> size(s.encodings) = 0)"),
        [*secret_scan.RULES],
    )


def stratified_shards(
    spark: SparkSession, data_dir: str, shards: int = 16
) -> DataFrame:
    """Assign each document a shard and slot. Shards have equal row counts and are stratified by source.

    `size` is the text length in bytes plus one separator. `law` records that shards are balanced by row count.
    `grown_shard` is null because adding a shard recomputes all shard boundaries.
    """
    size = octet_length(text_or_empty()).cast("long") + 1
    checksum = crc32(text_or_empty().cast("binary"))
    docs = read_corpus_table(spark, data_dir)
    docs = docs.select(
        "doc_id", "source", size.alias("size"), checksum.alias("text_crc32")
    )
    return assign_shards(docs, shards).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'rows' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
        "source",
    )


def url_verdicts(
    spark: SparkSession, data_dir: str, rules: Sequence[tuple[str, str]] = URL_RULES
) -> DataFrame:
    """Return each page's allow/block verdict and the rule that decided it. Pages that match no rule are allowed."""
    rules_df = spark.range(1).select(
        explode(lit([list(rule) for rule in rules]).cast("array<array<string>>"))
    )
    pages = read_corpus_table(spark, data_dir, "pages").select("page_id", "url")
    return apply_url_rules(
        pages, rules_df.selectExpr("col[0] AS rule", "col[1] AS verdict")
    ).drop("url")


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_path: str | None = None
) -> DataFrame:
    """Pack tokenized documents into training sequences and return each piece's position and token id checksum."""
    docs = read_corpus_table(spark, data_dir)
    pieces = tokenize_and_split(
        docs, load_codec(spark, tokenizer_path), SEQUENCE_TOKENS, SEPARATOR_ID
    )
    return pack_pieces(
        pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def similar_embeddings(
    spark: SparkSession,
    data_dir: str,
    queries: str = "mod(vec_id, 50) = 0",
    count: int = 5,
) -> DataFrame:
    """Find the nearest other embeddings by cosine similarity for each row matching the SQL predicate `queries`."""
    return find_nearest_neighbours(
        read_corpus_table(spark, data_dir, "embeddings"), queries, count
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on 75% of the corpus. `held_out` marks the test split."""
    held_out = expr("crc32(binary(string(doc_id))) % 4 <=> 2")
    docs = read_corpus_table(spark, data_dir).select(
        "doc_id", "text", "lang", held_out.alias("held_out")
    )
    model = train_language_model(docs.filter("NOT held_out"))
    return identify_languages(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_path: str | None = None
) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded text."""
    docs = read_corpus_table(spark, data_dir)
    return round_trip(
        docs, with_lexicon(load_codec(spark, tokenizer_path), docs)
    ).selectExpr(
        "doc_id",
        "bigint(size(ids)) AS n_tokens",
        "sha2(array_join(CAST(ids AS array<string>), ','), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the one retained among its exact duplicates, ignoring whitespace."""
    return mark_exact_duplicates(read_corpus_table(spark, data_dir))
