"""Encode and decode a corpus with a byte-level BPE tokenizer, matching the output of the `tokenizers` library.

The corpus's most frequent words are encoded once and compiled into a transducer that every executor memory-maps.
Tasks look words up in it and run the exact BPE merges only on a miss. Neither encoding nor decoding shuffles any text.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, arrow_udf, coalesce, col, length, lit

from rowtide.llm.batches import list_array, list_view
from rowtide.llm.byte_bpe import ByteBpe
from rowtide.llm.columns import valid_utf8_text
from rowtide.llm.lexicon import Lexicon, compile_lexicon
from rowtide.llm.ranking import compute_frequency_thresholds
from rowtide.llm.workers import distribute_file, prepare_workers
from rowtide.sources.scratch import working_tables

# Limit what is collected to compile a lexicon. Other words fall back to BPE merges, with the same result.
MAX_LEXICON_WORDS = 65_536
MAX_LEXICON_WORD_BYTES = 64


class Codec(NamedTuple):
    """An executor-side tokenizer handle: the broadcast tables and an optional lexicon file name."""

    tables: Broadcast
    lexicon_file: str | None = None

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        if self.lexicon_file is None:
            return self.tables.value.merge(words)
        in_lexicon, ids = Lexicon(SparkFiles.get(self.lexicon_file)).look_up(words)
        fallback_ids = self.tables.value.merge(words.filter(~in_lexicon))
        return pa.concat_arrays([ids, fallback_ids]).take(
            np.where(in_lexicon, in_lexicon.cumsum(), len(ids) + (~in_lexicon).cumsum())
            - 1
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode a batch of texts as token ids. Each distinct word in the batch is encoded once."""
        words, text_offsets = self.tables.value.split(texts)
        words = words.dictionary_encode()
        ids, word_offsets = list_view(
            self._encode_words(words.dictionary).take(words.indices)
        )
        return list_array(ids, word_offsets[text_offsets])

    def decode(self, ids: pa.Array) -> pa.Array:
        """Decode a batch of token id lists into texts."""
        return self.tables.value.decode(ids)


def load_codec(spark: SparkSession, tokenizer_path: str | None = None) -> Codec:
    """Load a tokenizer, without a lexicon, from a JSON file on the driver. See `ByteBpe` for the default."""
    prepare_workers(spark)
    return Codec(spark.sparkContext.broadcast(ByteBpe(tokenizer_path)))


def with_lexicon(
    codec: Codec, docs: DataFrame, max_words: int = MAX_LEXICON_WORDS
) -> Codec:
    """Return a copy of `codec` with a lexicon of up to `max_words` of the most frequent words across all `docs`."""

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, _ = codec.tables.value.split(batch["text"])
            yield pa.record_batch(
                pc.value_counts(words.cast(pa.binary())).flatten(), ["word", "count"]
            )

    counts = docs.select(valid_utf8_text().alias("text")).mapInArrow(
        count_words, "word binary, count long"
    )
    counts = (
        counts.filter(length("word") <= MAX_LEXICON_WORD_BYTES)
        .groupBy("word")
        .agg(F.sum("count").alias("count"))
    )
    with working_tables(docs.sparkSession) as materialize:
        counts = materialize(counts)
        min_count = compute_frequency_thresholds(counts, [], max_words).first()["floor"]
        words = (
            counts.filter(col("count") >= lit(min_count))
            .toArrow()["word"]
            .combine_chunks()
        )
    lexicon = compile_lexicon(
        dict(zip(words.to_pylist(), codec.tables.value.merge(words).to_pylist()))
    )
    return codec._replace(
        lexicon_file=distribute_file(docs.sparkSession, lexicon, ".lexicon")
    )


def encode_texts(docs: DataFrame, codec: Codec) -> DataFrame:
    """Add `ids`, the token ids of the full text, or an empty array for a null or empty text.

    No special tokens are added, but any that appear literally in a text are encoded as their ids.
    """

    @arrow_udf("array<int>")
    def encode_udf(texts: pa.Array) -> pa.Array:
        return codec.encode(texts)

    return docs.withColumn("ids", encode_udf(valid_utf8_text()))


def decode_ids(df: DataFrame, codec: Codec) -> DataFrame:
    """Add `decoded`, the text decoded from `ids` including special tokens, or an empty string for a null array."""

    @arrow_udf("string")
    def decode_udf(ids: pa.Array) -> pa.Array:
        return codec.decode(ids)

    return df.withColumn(
        "decoded", decode_udf(coalesce(col("ids").cast("array<int>"), array()))
    )


def round_trip(docs: DataFrame, codec: Codec) -> DataFrame:
    """Combine `encode_texts` and `decode_ids` in one UDF, to avoid serializing the ids back to Python."""

    @arrow_udf("struct<ids: array<int>, decoded: string>")
    def round_trip_udf(texts: pa.Array) -> pa.Array:
        ids = codec.encode(texts)
        return pa.StructArray.from_arrays([ids, codec.decode(ids)], ["ids", "decoded"])

    result = docs.withColumn("ids", round_trip_udf(valid_utf8_text()))
    return result.withColumns({"decoded": col("ids.decoded"), "ids": col("ids.ids")})
