"""Language identification by word frequencies, backing off to character n-grams.

An in-vocabulary word is scored by its log frequency in each language. An out-of-vocabulary (OOV) word gets the mean
score of its known n-grams, using the largest n with a match. The language with the highest total score is predicted.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col, log1p

from rowtide.llm.batches import (
    binary_array,
    byte_view,
    list_array,
    lengths_to_offsets,
    concat_ranges,
)
from rowtide.llm.columns import unpack_row_struct, valid_utf8_text, pack_row_struct
from rowtide.llm.ranking import compute_frequency_thresholds
from rowtide.llm.workers import prepare_workers
from rowtide.sources.scratch import working_tables

UNDETERMINED = "und"

# The model is collected and broadcast, so cap its features. The budget is split evenly across languages and levels.
MAX_FEATURES = 1_000_000
MAX_LANGUAGES = 500
MAX_NGRAM_LENGTH = 4

# Longer words are counted and scored only by their n-grams.
_MAX_WORD_LENGTH = 40
_WORD_LEVEL = 0

# Smoothing frequency for a feature not seen in a language. Weights are log frequencies relative to this baseline.
_UNSEEN_FREQUENCY = 1e-7


class _WordIndex(NamedTuple):
    """The `distinct` words in a batch, with the word index and text index of each occurrence."""

    distinct: pa.Array
    word: np.ndarray
    text: np.ndarray


def _extract_words(texts: pa.Array) -> _WordIndex:
    """Extract words as lowercase runs of letters and combining marks. Expensive steps run once per distinct token."""
    token_lists = pc.ascii_split_whitespace(texts)
    tokens = token_lists.flatten().dictionary_encode()
    letters_only = pc.replace_substring_regex(
        pc.utf8_lower(tokens.dictionary), r"[^\pL\pM]+", " "
    )
    run_lists = pc.ascii_split_whitespace(letters_only)
    has_letter = pc.match_substring_regex(run_lists.flatten(), r"\pL")
    words = run_lists.flatten().filter(has_letter).dictionary_encode()
    offsets = lengths_to_offsets(has_letter.to_numpy(zero_copy_only=False))[
        run_lists.offsets.to_numpy()
    ]
    occurrences = list_array(words.indices.to_numpy(), offsets).take(tokens.indices)
    text_idx = token_lists.value_parent_indices().take(
        occurrences.value_parent_indices()
    )
    return _WordIndex(
        words.dictionary, occurrences.flatten().to_numpy(), text_idx.to_numpy()
    )


def _extract_ngrams(words: pa.Array, n: int) -> tuple[pa.Array, np.ndarray]:
    """Return the character n-grams of `words` and each n-gram's word index. Words are space-padded when n > 1."""
    padded = words if n == 1 else pc.binary_join_element_wise("", words, "", " ")
    content, _ = byte_view(padded)
    char_offsets = np.append(np.flatnonzero(content & 0xC0 != 0x80), len(content))
    lengths = pc.utf8_length(padded).to_numpy()
    counts = np.maximum(lengths - n + 1, 0)
    starts = concat_ranges(lengths_to_offsets(lengths)[:-1], counts)
    byte_lengths = char_offsets[starts + n] - char_offsets[starts]
    ngrams = binary_array(
        content[concat_ranges(char_offsets[starts], byte_lengths)],
        lengths_to_offsets(byte_lengths),
    )
    return ngrams.cast(pa.string()), np.repeat(np.arange(len(words)), counts)


class _FeatureLevel(NamedTuple):
    """Sparse weights for words or for n-grams of one length. `offsets` delimits each feature's per-language entries."""

    features: pa.Array
    offsets: np.ndarray
    language: np.ndarray
    weight: np.ndarray

    def mean_weights(
        self, features: pa.Array, word_idx: np.ndarray, shape: tuple[int, int]
    ) -> np.ndarray:
        """Return the mean weight of each word's known features per language, or zeros if it has none."""
        feature_idx = pc.index_in(features, self.features).fill_null(-1).to_numpy()
        feature_idx, word_idx = (
            feature_idx[feature_idx >= 0],
            word_idx[feature_idx >= 0],
        )
        entry_counts = self.offsets[feature_idx + 1] - self.offsets[feature_idx]
        entry_idx = concat_ranges(self.offsets[feature_idx], entry_counts)
        flat_idx = (
            np.repeat(word_idx, entry_counts) * shape[1] + self.language[entry_idx]
        )
        sums = np.bincount(
            flat_idx, self.weight[entry_idx], shape[0] * shape[1]
        ).reshape(shape)
        return sums / np.maximum(np.bincount(word_idx, minlength=shape[0]), 1)[:, None]


class LanguageModel(NamedTuple):
    """Language classifier. `languages` is ordered most frequent first; `levels` holds words, then n-grams by length."""

    languages: list[str]
    levels: list[_FeatureLevel]

    def _word_weights(self, words: pa.Array) -> np.ndarray:
        weights = np.zeros((len(words), len(self.languages)))
        unseen = np.arange(len(words))
        for level in (_WORD_LEVEL, *range(len(self.levels) - 1, 0, -1)):
            features, word_idx = (
                (words, unseen)
                if level == _WORD_LEVEL
                else _extract_ngrams(words.take(unseen), level)
            )
            weights[unseen] = self.levels[level].mean_weights(
                features, word_idx, (len(unseen), len(self.languages))
            )
            unseen = unseen[~weights[unseen].any(axis=1)]
        return weights

    def predict(self, texts: pa.Array) -> pa.StructArray:
        """Return `lang_pred` and `score` for each text in a batch."""
        best = np.full(len(texts), len(self.languages))
        score = np.zeros(len(texts))
        if self.languages:
            words = _extract_words(texts)
            weights = np.ascontiguousarray(self._word_weights(words.distinct).T)
            sums = np.column_stack(
                [
                    np.bincount(words.text, weight[words.word], len(texts))
                    for weight in weights
                ]
            )
            counts = np.bincount(words.text, minlength=len(texts))
            # Words in a text are strongly correlated, so divide the sums by the square root of the word count.
            has_words = counts > 0
            logits = sums[has_words] / np.sqrt(counts[has_words, None])
            best[has_words] = logits.argmax(axis=1)
            score[has_words] = 1 / np.exp(
                logits - logits.max(axis=1, keepdims=True)
            ).sum(axis=1)
        labels = pa.array([*self.languages, UNDETERMINED]).take(best)
        return pa.StructArray.from_arrays(
            [labels, pa.array(score)], ["lang_pred", "score"]
        )


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        words = _extract_words(batch["text"])
        languages = batch["lang"].dictionary_encode()
        pairs = (
            languages.indices.to_numpy().astype(np.int64)[words.text] << 32 | words.word
        )
        pairs, counts = np.unique(pairs, return_counts=True)
        columns = [
            languages.dictionary.take(pairs >> 32),
            words.distinct.take(pairs & 0xFFFFFFFF),
            counts,
        ]
        yield pa.record_batch(columns, ["lang", "feature", "count"])


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Expand distinct word counts into feature counts for the words and all their n-grams."""
    for batch in batches:
        short_words = batch.filter(
            pc.less_equal(pc.utf8_length(batch["feature"]), _MAX_WORD_LENGTH)
        )
        levels = [pa.Table.from_batches([short_words])]
        for n in range(1, MAX_NGRAM_LENGTH + 1):
            ngrams, word_idx = _extract_ngrams(batch["feature"], n)
            counts = pa.table(
                [batch["lang"].take(word_idx), ngrams, batch["count"].take(word_idx)],
                batch.schema.names,
            )
            counts = counts.group_by(["lang", "feature"], use_threads=False).aggregate(
                [("count", "sum")]
            )
            levels.append(counts.rename_columns(batch.schema.names))
        for level, counts in enumerate(levels):
            yield from counts.append_column(
                "level", pa.array(np.full(len(counts), level, np.int32))
            ).to_batches()


def _build_feature_level(features: pa.Table, languages: list[str]) -> _FeatureLevel:
    distinct = pc.value_counts(features["feature"])
    lang_idx = pc.index_in(
        features["lang"], pa.array(languages, pa.string())
    ).to_numpy()
    return _FeatureLevel(
        distinct.field(0),
        lengths_to_offsets(distinct.field(1).to_numpy()),
        lang_idx,
        features["weight"].to_numpy(),
    )


def train_language_model(
    docs: DataFrame, max_features: int = MAX_FEATURES
) -> LanguageModel:
    """Train on documents with a non-null `lang`, keeping each language's most frequent words and n-grams."""
    prepare_workers(docs.sparkSession)
    labelled = docs.select(
        col("lang").cast("string"), valid_utf8_text().alias("text")
    ).filter("lang IS NOT NULL")
    schema = "lang string, feature string, count long"
    total = F.sum("count").alias("count")
    words = (
        labelled.mapInArrow(_count_words, schema).groupBy("lang", "feature").agg(total)
    )
    counts = (
        words.mapInArrow(_count_features, f"{schema}, level int")
        .groupBy("lang", "level", "feature")
        .agg(total)
    )

    with working_tables(docs.sparkSession) as materialize:
        counts = materialize(counts)
        letter_counts = (
            counts.filter("level = 1")
            .groupBy("lang")
            .agg(total)
            .take(MAX_LANGUAGES + 1)
        )
        if len(letter_counts) > MAX_LANGUAGES:
            raise ValueError(f"The column lang has more than {MAX_LANGUAGES} values")
        languages = [
            row["lang"]
            for row in sorted(
                letter_counts, key=lambda row: (-row["count"], row["lang"])
            )
        ]
        top_k = max_features // ((MAX_NGRAM_LENGTH + 1) * max(len(languages), 1))
        joined = counts.join(
            broadcast(compute_frequency_thresholds(counts, ["lang", "level"], top_k)),
            ["lang", "level"],
        )
        weight = log1p(col("count") / col("total") / _UNSEEN_FREQUENCY).alias("weight")
        features = (
            joined.filter("count >= floor")
            .select("level", "feature", "lang", weight)
            .toArrow()
            .sort_by("feature")
        )

    by_level = (
        features.filter(pc.field("level") == level)
        for level in range(MAX_NGRAM_LENGTH + 1)
    )
    return LanguageModel(
        languages, [_build_feature_level(level, languages) for level in by_level]
    )


def _add_prediction(docs: DataFrame, model: LanguageModel) -> DataFrame:
    prepare_workers(docs.sparkSession)
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    @arrow_udf("struct<lang_pred: string, score: double>")
    def predict(texts: pa.Array) -> pa.Array:
        return broadcast_model.value.predict(texts)

    # The UDF is marked nondeterministic only to stop Spark from evaluating it twice when filtering on its result.
    return pack_row_struct(
        docs, prediction=predict.asNondeterministic()(valid_utf8_text())
    ).select("row", "prediction.*")


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add `lang_pred` and its `score`, a probability over the model's languages, based only on the full text.

    Null texts, texts without letters and all texts scored by an empty model get `und` with score 0. Ties, such as for
    a script not seen in training, go to the most frequent language, with the probability split evenly.
    """
    return unpack_row_struct(_add_prediction(docs, model), "lang_pred", "score")


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float
) -> DataFrame:
    """Keep rows whose text scores at least `min_score` for one of the model's languages. Columns are unchanged.

    An empty model cannot score texts, so in that case only texts without letters are dropped.
    """
    if not model.languages:
        return docs.filter(valid_utf8_text().rlike(r"\p{L}"))
    return unpack_row_struct(
        _add_prediction(docs, model).filter(
            (col("score") > 0) & (col("score") >= min_score)
        )
    )
