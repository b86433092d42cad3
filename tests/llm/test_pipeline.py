"""End-to-end tests for the corpus pipeline, where each stage's output feeds the next. All PII is synthetic."""

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

import corpus_pipeline
from tests.builders import create_df, collect_sorted
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_clashing_columns_kept,
    sample_rows,
    with_clashing_columns,
)

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def test_each_stage_filters_or_redacts_its_injected_records(
    spark, samples, library_tokenizer
):
    lang_by_text = {
        row["text"][:300]: row["lang"]
        for row in sample_rows(samples / "sf0.001")
        if len(row["text"] or "") > 300
    }
    clean_samples = [
        (text, lang)
        for text, lang in lang_by_text.items()
        if not any(map(str.isdigit, text))
    ][:60]
    (first_text, lang), (second_text, _) = clean_samples[:2]
    injected_texts = {
        100: "12345 !!!",
        101: "未知の文字",
        102: first_text.replace(" ", "", 1),
        103: first_text + " the",
        104: second_text[:150] + " jo.doe@example.com",
    }
    rows = [
        (n, text, lang, None, len(text)) for n, (text, lang) in enumerate(clean_samples)
    ]
    rows += [
        rows[5],
        *((n, text, None, "web", None) for n, text in injected_texts.items()),
        (105, None, lang, None, None),
    ]
    docs, removed_by_stage = with_clashing_columns(create_df(spark, SCHEMA, rows)), {}

    for name, stage in corpus_pipeline.STAGES[:-1]:
        output_df = spark.createDataFrame(stage(spark, docs, "unused").toArrow())
        assert output_df.dtypes == docs.dtypes
        removed_by_stage[name] = [
            doc_id
            for (doc_id,) in collect_sorted(
                docs.select("doc_id").exceptAll(output_df.select("doc_id"))
            )
        ]
        docs = output_df
    assert removed_by_stage == {
        "language_id": [100, 101, 105],
        "exact_dedup": [5, 102],
        "near_dedup": [103],
        "pii": [],
    }
    assert_clashing_columns_kept(docs)
    assert docs.filter("NOT n_chars <=> length(text)").isEmpty()

    pieces = collect_sorted(
        corpus_pipeline.pack_sequences(spark, docs, "unused"), "doc_id", "ids"
    )
    texts = [
        library_tokenizer.decode(np.frombuffer(ids, "<u4")[:-1].tolist())
        for _, ids in pieces
    ]
    assert texts == [
        *(text for text, _ in clean_samples),
        second_text[:150] + " <EMAIL>",
    ]


def test_handles_edge_case_texts_with_null_ids_and_languages(spark, tmp_path):
    nulls = pa.nulls(len(EDGE_CASE_TEXTS))
    columns = {
        "doc_id": nulls.cast(pa.int64()),
        "text": EDGE_CASE_TEXTS,
        "lang": nulls.cast(pa.string()),
    }
    pq.write_table(pa.table(columns), tmp_path / "documents.parquet")
    expected_count = sum(any(map(str.isalpha, text or "")) for text in EDGE_CASE_TEXTS)
    assert (
        corpus_pipeline.run(spark, str(tmp_path)).filter("piece = 0").count()
        == expected_count
    )


def test_empty_table(spark, tmp_path):
    create_df(spark, SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
