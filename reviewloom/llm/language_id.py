"""Word-based language identification with character n-gram backoff (Jauhiainen et al., 2016).

A word seen in training is scored by its log frequency in each language, with a penalty for languages in which it never
occurred. An out-of-vocabulary word gets the mean score of its known character n-grams, using the longest n-gram length
that has a match. The predicted language is the one with the highest total score over the words of a text.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewloom.llm.arrays import SortedKeys, group_hashes, concat_ranges
from reviewloom.llm.samples import sample_balanced_texts
from reviewloom.llm.tables import limit_arrow_batch_size, with_derived_columns
from reviewloom.llm.texts import TokenizedTexts, as_strings, iter_chunks, map_chunks

UNDETERMINED = "und"
MAX_TRAINING_BYTES = 16 << 20
MAX_NGRAM_LENGTH = 5

_WHOLE_WORD = 0
_UNSEEN_COUNT = 0.1


def _extract_features(
    words: TokenizedTexts, word_indices: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return hashes of the selected words or their space-padded n-grams, and each hash's index into `word_indices`."""
    starts = words.starts[word_indices]
    stops = words.stops[word_indices]
    if length == _WHOLE_WORD:
        return words.hashes(starts, stops), np.arange(len(word_indices))
    counts = np.maximum(stops - starts + 3 - length, 0)
    positions = concat_ranges(starts - 1, counts)
    return words.hashes(positions, positions + length), np.repeat(
        np.arange(len(word_indices)), counts
    )


class _FeatureFrequencies:
    """Per-language log10 frequencies for features of one length, stored as gains over the unseen-feature penalty."""

    def __init__(
        self, keys: np.ndarray, language_ids: np.ndarray, counts: np.ndarray
    ) -> None:
        totals = np.bincount(language_ids, counts, 1)
        groups = group_hashes(keys)
        self.keys = SortedKeys(groups.keys)
        self.bounds = groups.bounds.astype(np.int32)
        self.languages = language_ids[groups.order].astype(np.int16)
        self.gains = np.log10(
            counts / totals[language_ids] * totals.max() / _UNSEEN_COUNT,
            dtype=np.float32,
        )[groups.order]


@dataclass(frozen=True)
class LanguageProfiles:
    """The fitted languages and their feature frequencies, keyed by feature length in backoff order."""

    languages: list[str]
    frequencies: dict[int, _FeatureFrequencies]

    def _word_gains(
        self, words: TokenizedTexts, distinct_indices: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return sparse (distinct word index, language id, partial gain) triples as three parallel arrays."""
        unmatched = np.arange(len(distinct_indices))
        parts = []
        for length, features in self.frequencies.items():
            keys, word_indices = _extract_features(
                words, distinct_indices[unmatched], length
            )
            positions = features.keys.find(keys)
            word_indices = word_indices[positions >= 0]
            positions = positions[positions >= 0]
            match_counts = np.bincount(word_indices, minlength=len(unmatched))
            entry_counts = features.bounds[positions + 1] - features.bounds[positions]
            entries = concat_ranges(features.bounds[positions], entry_counts)
            word_indices = np.repeat(word_indices, entry_counts)
            parts.append(
                (
                    unmatched[word_indices],
                    features.languages[entries],
                    features.gains[entries] / match_counts[word_indices],
                )
            )
            unmatched = unmatched[match_counts == 0]
        return tuple(map(np.concatenate, zip(*parts)))

    def predict(self, texts: pa.Array) -> pa.Array:
        """Return the most likely `language` and its `confidence` for each text."""
        strings = as_strings(texts)
        words = TokenizedTexts(strings)
        groups = group_hashes(words.hashes(words.starts, words.stops))
        token_word_ids = groups.spread(np.arange(len(groups.keys)))
        word_ids, language_ids, gains = self._word_gains(words, groups.firsts)
        scores = np.zeros((max(len(self.languages), 1), len(strings)))
        for language_id, language_scores in enumerate(scores):
            mask = language_ids == language_id
            word_scores = np.bincount(word_ids[mask], gains[mask], len(groups.keys))
            language_scores += np.bincount(
                words.owners, word_scores[token_word_ids], len(language_scores)
            )
        # Words in a text are strongly correlated, so divide the log odds by the square root of the word count.
        odds = 10 ** (
            (scores - scores.max(axis=0)) / np.sqrt(np.maximum(words.counts, 1))
        )
        is_classifiable = np.array(
            [any(map(str.isalpha, string)) for string in strings], bool
        ) & bool(self.languages)
        labels = pa.array([UNDETERMINED, *self.languages]).take(
            (scores.argmax(axis=0) + 1) * is_classifiable
        )
        return pa.StructArray.from_arrays(
            [labels, pa.array(is_classifiable / odds.sum(axis=0))],
            ["language", "confidence"],
        )


def _count_features(
    batches: Iterable[pa.RecordBatch], lengths: list[int]
) -> Iterator[pa.RecordBatch]:
    for examples in iter_chunks(batches):
        for language in pc.unique(examples["label"]):
            words = TokenizedTexts(
                as_strings(
                    examples["text"].filter(pc.equal(examples["label"], language))
                )
            )
            word_groups = group_hashes(words.hashes(words.starts, words.stops))
            for length in lengths:
                keys, word_ids = _extract_features(words, word_groups.firsts, length)
                features = group_hashes(keys)
                yield pa.record_batch(
                    {
                        "length": np.full(len(features.keys), length, np.int8),
                        "language": pa.repeat(language, len(features.keys)),
                        "key": features.keys.view(np.int64),
                        "n": features.sum(np.diff(word_groups.bounds)[word_ids]),
                    }
                )


def fit_language_profiles(
    docs: DataFrame,
    label: str = "lang",
    max_ngram_length: int = MAX_NGRAM_LENGTH,
    max_training_bytes: int = MAX_TRAINING_BYTES,
) -> LanguageProfiles:
    """Fit a profile for each language in the column named by `label`.

    Training uses whole documents totalling at most `max_training_bytes`, split equally across languages. Every word
    and n-gram in the sample is kept, so this also bounds the size of the profiles. Null labels and texts are ignored,
    and identical texts are deduplicated. With no training examples, the profiles contain no languages.
    """
    examples = docs.select("doc_id", "text", F.col(label).cast("string").alias("label"))
    lengths = [_WHOLE_WORD, *range(max_ngram_length, 0, -1)]
    partial_counts = sample_balanced_texts(examples, max_training_bytes).mapInArrow(
        lambda batches: _count_features(batches, lengths),
        "length byte, language string, key long, n long",
    )
    counts = (
        partial_counts.groupBy("length", "language", "key")
        .agg(F.sum("n").alias("n"))
        .toArrow()
    )
    languages = pc.unique(counts["language"]).sort()

    def build_frequencies(length: int) -> _FeatureFrequencies:
        features = counts.filter(pc.field("length") == length)
        language_ids = pc.index_in(features["language"], languages).to_numpy()
        return _FeatureFrequencies(
            features["key"].to_numpy().view(np.uint64),
            language_ids,
            features["n"].to_numpy(),
        )

    return LanguageProfiles(
        languages.to_pylist(), {length: build_frequencies(length) for length in lengths}
    )


def identify_languages(docs: DataFrame, profiles: LanguageProfiles) -> DataFrame:
    """Classify each full text independently, adding `lang_pred` and `lang_score` (confidence from 0 to 1).

    Null texts and texts without letters get `und` with score 0, as do all texts if the profiles are empty. Ties are
    broken by language name, so a text in an unknown script gets the first language with the lowest possible
    confidence. Duplicate rows get the same prediction, and empty input produces no rows.
    """
    limit_arrow_batch_size(docs.sparkSession)
    broadcast_profiles = docs.sparkSession.sparkContext.broadcast(profiles)

    @F.arrow_udf("language string, confidence double")
    def predict(texts: pa.Array) -> pa.Array:
        return map_chunks(texts, broadcast_profiles.value.predict)

    return with_derived_columns(
        docs,
        predict("text"),
        lambda prediction: {
            "lang_pred": prediction["language"],
            "lang_score": prediction["confidence"],
        },
    )
