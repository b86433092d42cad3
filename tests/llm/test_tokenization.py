"""Tests for token encoding and decoding, using the `tokenizers` library as the reference."""

import hashlib
import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rowtide.llm import jobs
from rowtide.llm.byte_bpe import ByteBpe
from rowtide.llm.lexicon import Lexicon, compile_lexicon
from rowtide.llm.tokenization import decode_ids, encode_texts, round_trip, with_lexicon
from tests.builders import create_df, collect_sorted
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    assert_clashing_columns_kept,
    documents,
    sample_rows,
    with_clashing_columns,
)

FRAGMENTS = [
    "'s",
    "'ll",
    "'",
    "'S",
    " ",
    "  ",
    "\n",
    "\u00a0",
    "\u3000",
    "\x1c",
    "\x85",
    "a",
    "re",
]
FRAGMENTS += [
    "é",
    "漢",
    "1",
    "²",
    "!",
    "😀",
    "\u0301",
    "<|endoftext|>",
    "<|end",
    "oftext|>",
    "ab" * 40,
]


def create_lexicon(entries, directory):
    (directory / "words").write_bytes(compile_lexicon(entries))
    return Lexicon(str(directory / "words"))


@settings(max_examples=200, deadline=None)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=2), max_size=10).map(
            "".join
        ),
        max_size=8,
    )
)
def test_batch_encoding_matches_library_tokenizer(codec, library_tokenizer, texts):
    ids = codec.encode(pa.array(texts, pa.string()))
    assert ids.to_pylist() == [
        library_tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert codec.decode(ids).to_pylist() == texts


def test_lexicon_returns_exactly_its_entries(tmp_path):
    rng = random.Random(1)
    words = list(
        {bytes(rng.choices(b"ab\x00\xff", k=rng.randint(1, 6))) for _ in range(2000)}
    )
    entries = {word: rng.choices(range(3), k=rng.randint(1, 4)) for word in words[::2]}
    hit_mask, ids = create_lexicon(entries, tmp_path).look_up(pa.array(words))
    assert hit_mask.tolist() == [word in entries for word in words]
    assert ids.to_pylist() == list(entries.values())


def test_words_with_different_ids_share_suffix_states(tmp_path):
    entries = {
        bytes([first_byte]) + b"alking": [first_byte, 1000] for first_byte in b"btw"
    }
    assert create_lexicon(entries, tmp_path).states == len(b"walking") + 2


@pytest.mark.parametrize("lexicon_words", [0, 3, 1000])
def test_result_does_not_depend_on_the_lexicon(
    spark, codec, library_tokenizer, lexicon_words
):
    texts = [*EDGE_CASE_TEXTS, *["the cat and the hat<|endoftext|>"] * 2]
    docs = with_clashing_columns(documents(spark, texts))
    round_trip_df = decode_ids(
        encode_texts(docs, with_lexicon(codec, docs, lexicon_words)), codec
    )
    assert collect_sorted(round_trip_df, "doc_id", "ids", "decoded") == [
        (doc_id, library_tokenizer.encode(text or "").ids, text or "")
        for doc_id, text in enumerate(texts)
    ]
    assert_clashing_columns_kept(round_trip_df)


def test_decoding_invalid_ids_matches_library_tokenizer(
    spark, codec, library_tokenizer
):
    id_lists = [[47249, 64, 99999, 50256], [64, None, -1], None]
    ids_df = spark.createDataFrame(enumerate(id_lists, 1), "n int, ids array<int>")
    expected_text = library_tokenizer.decode(
        [47249, 64, 99999, 50256], skip_special_tokens=False
    )
    assert collect_sorted(decode_ids(ids_df, codec), "n", "decoded") == [
        (1, expected_text),
        (2, "a"),
        (3, ""),
    ]


def test_empty_table(spark, codec):
    assert round_trip(
        create_df(spark, DOCUMENT_SCHEMA),
        with_lexicon(codec, create_df(spark, DOCUMENT_SCHEMA)),
    ).isEmpty()


def test_rejects_unsupported_tokenizer_config(library_tokenizer, tmp_path):
    (tmp_path / "other.json").write_text(
        library_tokenizer.to_str().replace('"dropout":null', '"dropout":0.1')
    )
    with pytest.raises(ValueError, match="byte-level"):
        ByteBpe(str(tmp_path / "other.json"))


def test_sample_digests(spark, sample_dir, library_tokenizer):
    expected = []
    for row in sample_rows(sample_dir):
        ids = library_tokenizer.encode(row["text"] or "", add_special_tokens=False).ids
        texts = ",".join(map(str, ids)), library_tokenizer.decode(
            ids, skip_special_tokens=False
        )
        expected.append(
            (
                row["doc_id"],
                len(ids),
                *(hashlib.sha256(text.encode()).hexdigest() for text in texts),
            )
        )
    assert collect_sorted(jobs.token_round_trip(spark, sample_dir)) == sorted(expected)
