"""Toxicity scoring with a weighted finite-state grammar.

A lexicon maps words to classes, and each clause is matched against the grammar in `clause_grammar`. A document's score
is the logistic function of the weighted sum of its matches. Both corpus-specific parts are learned from labelled
documents: the insult words and stems, in any language, and the weights.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from fnmatch import fnmatchcase
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewloom.llm.arrays import SortedKeys
from reviewloom.llm.clause_grammar import (
    ENGLISH_LEXICON,
    PATTERNS,
    WordFlag,
    WordClass,
    match_clause,
)
from reviewloom.llm.samples import sample_balanced_texts, sample_labelled_documents
from reviewloom.llm.tables import stored, limit_arrow_batch_size, words
from reviewloom.llm.texts import (
    TokenizedTexts,
    as_strings,
    code_points,
    hash_strings,
    map_chunks,
)
from reviewloom.operators.layout import repartition_for_expansion

THRESHOLD = 0.7
MAX_LABELLED_ROWS = 50_000
MAX_TRAINING_BYTES = 12 << 20

_CLAUSE_TERMINATORS = code_points(".!?;\n。！？")
_QUOTES = code_points('"“”„«»')
_PUNCTUATION = np.concatenate((_QUOTES, code_points(",:–—，")))

_STEM_WILDCARD = "*"
_STEM_LENGTHS = (3, 4, 5, 6, 7, 8)

# Thresholds for learning an insult: its frequency ratio in toxic vs. clean texts, and the evidence of its hits in nats.
_MIN_LIFT = 6
_MIN_EVIDENCE = 9

# The cap on hits per entry per text, and the total hits per text beyond which further hits have diminishing returns.
_HITS_PER_TEXT = 3
_HITS_TO_EXPLAIN = 4

# Benign uses cluster by language or topic, so their corpus-wide rate is multiplied by this factor when scoring a text.
_DOUBT = 20

_PRIOR_STRENGTH = 0.3


@dataclass(frozen=True)
class Lexicon:
    """A mapping from lowercase words to word classes. An entry ending in `*` is a stem and matches by prefix.

    `innocent` holds the per-character rate at which some entries occur in clean texts. The more likely a text of a
    given length is to contain such an entry by chance, the less a match on it weighs.
    """

    entries: Mapping[str, WordClass] = field(
        default_factory=lambda: {
            word: word_class
            for word_class, terms in ENGLISH_LEXICON.items()
            for word in terms.split()
        }
    )
    innocent: Mapping[str, float] = field(default_factory=dict)

    @cached_property
    def _tables(self) -> list[tuple[int, SortedKeys, np.ndarray]]:
        """Entry index lookup tables: one per stem length, then one for whole words (length 0), which override stems."""
        entries_by_length = defaultdict(dict)
        for idx, entry in enumerate(self.entries):
            entries_by_length[(len(entry) - 1) * entry.endswith(_STEM_WILDCARD)][
                entry.removesuffix(_STEM_WILDCARD)
            ] = idx
        tables = []
        for length in sorted(entries_by_length, key=lambda length: length or np.inf):
            keys = hash_strings(list(entries_by_length[length]))
            entry_indices = np.array(list(entries_by_length[length].values()))
            tables.append(
                (length, SortedKeys(np.sort(keys)), entry_indices[np.argsort(keys)])
            )
        return tables

    def classify(self, tokens: TokenizedTexts) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's class and its rate of occurrence in clean texts."""
        matched_entries = np.full(len(tokens.starts), -1)
        for length, keys, entry_indices in self._tables:
            candidates = np.flatnonzero(tokens.stops - tokens.starts >= length)
            key_indices = keys.find(
                tokens.hashes(
                    tokens.starts[candidates],
                    (
                        tokens.starts[candidates] + length
                        if length
                        else tokens.stops[candidates]
                    ),
                )
            )
            matched_entries[candidates[key_indices >= 0]] = entry_indices[
                key_indices[key_indices >= 0]
            ]
        rates = np.array(
            [*(self.innocent.get(entry, 0.0) for entry in self.entries), 0.0]
        )
        return (
            np.array([*self.entries.values(), WordClass.OTHER], np.int8)[
                matched_entries
            ],
            rates[matched_entries],
        )


def _extract_features(lexicon: Lexicon, texts: pa.Array) -> np.ndarray:
    """Return a feature vector per text: the capped, weighted match count of each pattern, then 1 for the bias."""
    strings = as_strings(texts)
    tokens = TokenizedTexts(strings)
    classes, rates = lexicon.classify(tokens)
    matches = np.zeros((len(texts), len(PATTERNS)))
    # Every pattern requires one of these classes, so skip clauses that contain neither.
    triggers = np.flatnonzero(
        (classes == WordClass.INSULT) | (classes == WordClass.VIOLENCE)
    )
    clause_ends, punct_positions = (
        np.flatnonzero(np.isin(tokens.codes, marks, kind="sort"))
        for marks in (_CLAUSE_TERMINATORS, _PUNCTUATION)
    )
    punct_classes = np.where(
        np.isin(tokens.codes[punct_positions], _QUOTES),
        WordClass.QUOTE,
        WordClass.PAUSE,
    )
    clauses, first_triggers = np.unique(
        np.searchsorted(clause_ends, tokens.starts[triggers]), return_index=True
    )
    positions, classes, rates = (
        np.insert(
            word_values, np.searchsorted(tokens.starts, punct_positions), punct_values
        )
        for word_values, punct_values in (
            (tokens.starts, punct_positions),
            (classes, punct_classes),
            (rates, 0.0),
        )
    )
    starts = np.searchsorted(positions, clause_ends[clauses - 1])
    stops = np.searchsorted(positions, clause_ends[clauses])
    for text_idx, start, stop in zip(
        tokens.owners[triggers[first_triggers]], starts, stops
    ):
        for offset, pattern in match_clause(classes[start:stop].tolist()):
            matches[text_idx, pattern] += 1 / (
                1 + _DOUBT * rates[start + offset] * len(strings[text_idx])
            )
    return np.column_stack((np.minimum(matches, _HITS_TO_EXPLAIN), np.ones(len(texts))))


def _prior_weights() -> np.ndarray:
    """Return the default weights, used when there are no labels.

    One threat, one targeted insult or two untargeted insults make a text toxic, unless negated or in reported speech.
    """

    def compute_weight(pattern: WordFlag) -> float:
        severity = (
            7.0
            if WordFlag.THREAT in pattern
            else 6.0 if WordFlag.AIMED in pattern else 3.0
        )
        return (
            severity
            * (0.1 if WordFlag.NEGATED in pattern else 1)
            * (0.3 if WordFlag.REPORTED in pattern else 1)
        )

    return np.array([*map(compute_weight, PATTERNS), -4.0])


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon with pattern weights and a bias term. The defaults work without training."""

    lexicon: Lexicon = field(default_factory=Lexicon)
    weights: np.ndarray = field(default_factory=_prior_weights)

    def score(self, texts: pa.Array) -> pa.Array:
        """Return the probability that each text is toxic."""
        return pa.array(
            _logistic(
                (_extract_features(self.lexicon, texts) * self.weights).sum(axis=1)
            )
        )


def _logistic(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def _deduplicate_examples(examples_df: DataFrame) -> DataFrame:
    """Keep one example per label and word-trigram MinHash, since near duplicates add no evidence."""
    shifted_words = [F.slice("words", start, F.size("words")) for start in (1, 2, 3)]
    min_hash = F.array_min(
        F.transform(F.arrays_zip(*shifted_words), lambda trigram: F.xxhash64(trigram))
    )
    hashed_df = examples_df.withColumn("words", words("text")).withColumn(
        "least", min_hash
    )
    return stored(
        repartition_for_expansion(hashed_df, "least")
        .groupBy("label", "least")
        .agg(F.min("text").alias("text"))
        .drop("least")
    )


def _count_entry_matches(examples_df: DataFrame) -> DataFrame:
    """Count the occurrences of each word and stem per example, capped at `_HITS_PER_TEXT`."""
    tokens = F.regexp_extract_all(F.lower("text"), F.lit(r"[\p{L}\p{M}]+"), 0)
    keyed_df = examples_df.withColumn("example", F.xxhash64("label", "text"))
    word_counts_df = (
        keyed_df.withColumn("word", F.explode(tokens))
        .groupBy("label", "example", "word")
        .count()
    )
    stems = [
        F.when(
            F.length("word") >= n,
            F.concat(F.substring("word", 1, n), F.lit(_STEM_WILDCARD)),
        )
        for n in _STEM_LENGTHS
    ]
    entries_df = word_counts_df.withColumn(
        "entry", F.explode(F.array("word", *stems))
    ).dropna()
    return entries_df.groupBy("label", "example", "entry").agg(
        F.expr(f"least(sum(count), {_HITS_PER_TEXT}) AS hits")
    )


def _entries_overlap(first: str, second: str) -> bool:
    """Return whether any word can match both entries."""
    return fnmatchcase(first.removesuffix(_STEM_WILDCARD), second) or fnmatchcase(
        second.removesuffix(_STEM_WILDCARD), first
    )


def _greedy_set_cover(
    hits: Mapping[str, Counter],
    costs: Mapping[str, float],
    known_entries: Sequence[str],
    min_gain: float,
) -> list[str]:
    """Greedily select the entries that best cover the toxic examples until no marginal gain reaches `min_gain`.

    A word that only co-occurs with insults adds no coverage and has zero gain. Each round also selects entries with at
    least half the best gain; otherwise the first of several interchangeable insults would exclude the rest.
    """
    coverage = sum((hits.get(entry, Counter()) for entry in known_entries), Counter())

    def compute_gain(entry: str) -> float:
        if all(coverage[example] >= _HITS_PER_TEXT for example in hits[entry]):
            return 0.0
        ranks = (
            coverage[example] + n
            for example, count in hits[entry].items()
            for n in range(1, count + 1)
        )
        return (
            math.fsum(min(_HITS_TO_EXPLAIN / rank, 1) ** 2 for rank in ranks)
            - costs[entry]
        )

    selected, candidates = [], list(costs)
    while gains := {
        entry: gain for entry in candidates if (gain := compute_gain(entry)) >= min_gain
    }:
        candidates = sorted(
            gains,
            key=lambda entry: (
                gains[entry],
                not entry.endswith(_STEM_WILDCARD),
                len(entry),
                entry,
            ),
        )
        gain_threshold = gains[candidates[-1]] / 2
        while candidates and gains[candidates[-1]] >= gain_threshold:
            selected.append(candidates[-1])
            coverage += hits[selected[-1]]
            candidates = [
                entry
                for entry in candidates
                if not _entries_overlap(entry, selected[-1])
            ]
    return selected


def _learn_insults(examples_df: DataFrame, lexicon: Lexicon) -> Lexicon:
    agg_exprs = [
        "count_if(label = 1)",
        "count_if(label = 0)",
        "sum(length(text) * (1 - label))",
    ]
    num_toxic, num_clean, num_clean_chars = examples_df.selectExpr(*agg_exprs).first()
    if not (num_toxic and num_clean_chars):
        return lexicon
    entry_stats_df = (
        _count_entry_matches(examples_df)
        .groupBy("entry")
        .agg(
            F.expr("sum(hits * label) AS toxic"),
            F.expr("sum(hits * (1 - label)) AS clean"),
            F.expr("sum(label) AS texts"),
        )
    )
    odds = num_toxic / num_clean
    high_lift_df = entry_stats_df.where(
        (F.col("texts") > 2)
        & (F.col("toxic") >= _MIN_LIFT * odds * (F.col("clean") + 0.5))
    )
    clean_counts = dict(high_lift_df.select("entry", "clean").collect())

    known_entries = [
        entry
        for entry, word_class in lexicon.entries.items()
        if word_class == WordClass.INSULT
    ]
    hits = defaultdict(Counter)
    for row in (
        _count_entry_matches(examples_df.where("label = 1"))
        .where(F.col("entry").isin([*clean_counts, *known_entries]))
        .collect()
    ):
        hits[row.entry][row.example] = row.hits
    candidates = [
        entry
        for entry in clean_counts
        if not any(_entries_overlap(entry, word) for word in known_entries)
    ]
    costs = {entry: _MIN_LIFT / 2 * odds * clean_counts[entry] for entry in candidates}
    learned_entries = _greedy_set_cover(
        hits, costs, known_entries, _MIN_EVIDENCE / math.log1p(1 / odds)
    )
    clean_rates = {
        entry: clean_counts[entry] / num_clean_chars for entry in learned_entries
    }
    return Lexicon(
        {**dict.fromkeys(learned_entries, WordClass.INSULT), **lexicon.entries},
        {**clean_rates, **lexicon.innocent},
    )


def _fit_weights(features: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit a logistic regression using the damped Newton method.

    Learns a shared scale factor for the prior weights and an L2-regularized adjustment to each, so patterns missing
    from the training data keep their relative rank.
    """
    prior = _prior_weights()
    basis = np.column_stack((np.eye(len(prior)), prior))
    design, offset, delta = features @ basis, features @ prior, np.zeros(len(prior) + 1)

    def compute_loss(delta: np.ndarray) -> float:
        logits = offset + design @ delta
        return (
            np.logaddexp(0, logits) - labels * logits
        ).sum() + _PRIOR_STRENGTH * delta @ delta / 2

    while True:
        predicted = _logistic(offset + design @ delta)
        gradient = design.T @ (predicted - labels) + _PRIOR_STRENGTH * delta
        hessian = (
            design.T * (predicted * (1 - predicted))
        ) @ design + _PRIOR_STRENGTH * np.eye(len(delta))
        step = np.linalg.solve(hessian, gradient)
        current_loss = compute_loss(delta)
        while compute_loss(delta - step) > current_loss:
            step /= 2
        delta -= step
        if current_loss - compute_loss(delta) < 1e-9:
            return prior + basis @ delta


def learn_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "toxic",
    lexicon: Lexicon | None = None,
    max_labelled_rows: int = MAX_LABELLED_ROWS,
    max_training_bytes: int = MAX_TRAINING_BYTES,
) -> ToxicityModel:
    """Extend `lexicon` (English by default) and fit the weights from a table of `doc_id` and a 0/1 `label_col`.

    The classifier is trained on a sample of at most `max_labelled_rows` labels. Their documents are sampled without
    truncation up to `max_training_bytes` in total, half per class. Null ids, labels and texts are ignored, and near
    duplicates count once. Returns the default model if there are no examples.
    """
    labelled_df = sample_labelled_documents(docs, labels, label_col, max_labelled_rows)
    examples_df = _deduplicate_examples(
        sample_balanced_texts(labelled_df, max_training_bytes)
    )
    lexicon = _learn_insults(examples_df, lexicon or Lexicon())

    @F.arrow_udf("array<double>")
    def featurize(texts: pa.Array) -> pa.Array:
        return map_chunks(
            texts,
            lambda chunk: pa.array(
                list(_extract_features(lexicon, chunk)), pa.list_(pa.float64())
            ),
        )

    rows = sorted(
        examples_df.select("label", featurize("text").alias("features")).collect()
    )
    feature_matrix = np.array([row.features for row in rows]).reshape(
        len(rows), len(_prior_weights())
    )
    return ToxicityModel(
        lexicon, _fit_weights(feature_matrix, np.array([row.label for row in rows]))
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a `toxicity` score between 0 and 1, based on every clause of the full text.

    A null or empty text has no matches and gets the same low score as any short, clean text. The score depends only on
    the text, so duplicate rows get the same score. Empty input returns no rows.
    """
    limit_arrow_batch_size(docs.sparkSession)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return map_chunks(texts, model.score)

    return docs.withColumn("toxicity", score("text"))
