"""Tests for the Spark session configuration required by the corpus operators. All texts are synthetic."""

import pyarrow as pa
import pyarrow.parquet as pq

import corpus_pipeline
from rowtide.llm import workers
from tests.builders import configured


def get_direct_buffer_bytes(spark) -> int:
    """Return the size in bytes of the JVM's direct (off-heap) buffers."""
    metric = getattr(spark._jvm.org.apache.spark.metrics, "DirectPoolMemory$")
    return getattr(metric, "MODULE$").getMetricValue(None)


def test_scan_does_not_retain_texts_in_off_heap_memory(spark, tmp_path):
    texts = pa.array(f"{number} {'word ' * 200}" for number in range(64_000))
    columns = {
        "doc_id": range(len(texts)),
        "text": texts,
        "lang": pa.nulls(len(texts), pa.string()),
    }
    path = str(tmp_path / "documents.parquet")
    pq.write_table(pa.table(columns), path, compression="none")

    baseline_bytes = get_direct_buffer_bytes(spark)
    assert corpus_pipeline.filter_languages(
        spark, spark.read.parquet(path), "unused"
    ).count() == len(texts)
    assert get_direct_buffer_bytes(spark) - baseline_bytes < texts.nbytes / 8


def test_prepare_workers_preserves_explicit_vectored_reads_setting(spark):
    with configured(spark, {workers.VECTORED_READS_SETTING: "true"}):
        workers.prepare_workers(spark)
        assert spark.conf.get(workers.VECTORED_READS_SETTING) == "true"
