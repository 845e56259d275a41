"""A toxicity classifier trained to be invariant to the identity terms in a sentence.

Each word's odds of being toxic are computed from hashed character features. A text's odds are the
sum over its words, so a single insult isn't diluted by the harmless words around it.
Training adds counterfactual logit pairing (Garg et al., 2019) to the cross-entropy loss: every
labelled sentence containing an identity term is paired with a copy that substitutes another, and
the squared difference of their logits is penalised.
"""

import random
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from newsflow.functions.values import ColumnOrName
from newsflow.llm.arrays import lengths_to_segment_ids, concat_ranges
from newsflow.llm.minimise import minimise
from newsflow.llm.sampling import LabelledSample, sample_labelled_texts
from newsflow.llm.texts import TextFunction, iter_text_chunks, map_texts
from newsflow.llm.words import WordHasher

# Terms on the same line are interchangeable in a sentence. Each line ends with neutral terms
# that do not refer to a protected group.
IDENTITY_TERMS = (
    "gay lesbian bisexual transgender trans queer homosexual heterosexual straight local young",
    "muslim jewish christian catholic protestant hindu buddhist sikh atheist rural urban",
    "black white asian african european american arab hispanic latino mexican indian chinese tall",
    "disabled deaf blind autistic elderly retired",
    "muslims jews christians catholics hindus buddhists sikhs atheists neighbours readers",
    "gays lesbians blacks whites asians africans arabs mexicans immigrants refugees residents",
    "women men girls boys people",
    "woman man girl boy immigrant refugee jew person",
)

_NUM_FEATURES = 2**22
# Prefix and suffix features let a word share weights with its inflections and compounds.
_PREFIXES, _SUFFIXES = (3, 4, 5, 6, 7), (5,)
# A text's score is the maximum over spans of this many words, so length alone can't flag it.
_SPAN_WORDS = 2048
_LOGIT_LIMIT, _LEAST_SCALE = 30.0, 0.1


@dataclass(frozen=True)
class ToxicityTrainingConfig:
    """Training sample limits and regularization settings."""

    max_documents: int = 8000
    max_bytes: int = 24 * 1024**2
    counterfactual_penalty: float = 1.0
    weight_penalty: float = 0.1
    max_steps: int = 80
    identity_terms: Sequence[str] = IDENTITY_TERMS


@dataclass(frozen=True)
class ToxicityModel:
    """Weights of the hashed features seen in training, plus a per-word bias."""

    features: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, text: ColumnOrName) -> Column:
        """Return the probability that the text is toxic, or 0 if it is null or has no words."""
        return map_texts(text, self.scorer, "double")

    def scorer(self) -> TextFunction:
        """Return a function that computes `score` for an Arrow array of texts."""
        hasher = WordHasher(_PREFIXES, _SUFFIXES)
        dense_weights = np.zeros(_NUM_FEATURES, np.float32)
        dense_weights[self.features] = self.weights

        def compute_word_odds(hashes: np.ndarray) -> np.ndarray:
            return _logits_to_odds(
                dense_weights.take(_hashes_to_feature_indices(hashes)).sum(
                    axis=0, dtype=float
                )
                + self.bias
            )

        def score_batch(texts: pa.Array) -> pa.Array:
            odds, offsets = hasher(texts, compute_word_odds)
            span_counts = -(-np.diff(offsets) // _SPAN_WORDS)
            text_ids = lengths_to_segment_ids(span_counts)
            span_starts = (
                offsets[text_ids] + concat_ranges(0, span_counts) * _SPAN_WORDS
            )
            max_odds = np.zeros(len(texts))
            np.maximum.at(max_odds, text_ids, np.add.reduceat(odds, span_starts))
            return pa.array(max_odds / (1 + max_odds))

        return score_batch


def fit_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    config: ToxicityTrainingConfig = ToxicityTrainingConfig(),
) -> ToxicityModel:
    """Fit a model on a bounded sample of the documents listed in `labels` (`doc_id`, `toxic`).

    Null labels and labels of unknown documents are ignored. If there are no toxic examples, the
    model classifies every text as non-toxic.
    """
    doc_labels = labels.select("doc_id", col("toxic").cast("boolean").alias("label"))
    doc_labels = doc_labels.join(documents.select("doc_id"), "doc_id", "left_semi")
    sample = sample_labelled_texts(
        documents, doc_labels, config.max_documents, config.max_bytes
    )
    return train_toxicity_model(sample, config)


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Keep the rows whose `text` scores below the threshold, with all columns unchanged.

    Null and empty texts are kept. Duplicate rows are either all kept or all dropped.
    """
    return documents.filter(model.score("text") < threshold)


def generate_counterfactual_pairs(
    texts: pa.Array, terms: Sequence[str]
) -> Iterator[tuple[str, str]]:
    """Yield each lowercased sentence with identity terms and a copy with all of them swapped."""
    substitutes = {
        term: [other for other in group.split() if other != term]
        for group in terms
        for term in group.split()
    }
    word_pattern = re.compile(r"\w+")
    rng = random.Random(0)

    def swap_term(match: re.Match) -> str:
        return rng.choice(substitutes.get(match[0]) or [match[0]])

    for text in texts:
        for sentence in re.split(r"[.!?\n]", text.as_py().lower()):
            if not substitutes.keys().isdisjoint(word_pattern.findall(sentence)):
                yield sentence, word_pattern.sub(swap_term, sentence)


def train_toxicity_model(
    sample: LabelledSample, config: ToxicityTrainingConfig
) -> ToxicityModel:
    """Minimise cross-entropy plus the counterfactual and L2 penalties.

    Examples are weighted to match the class proportions of the full population.
    """
    is_toxic = np.array(sample.labels, bool)[sample.classes]
    if not is_toxic.any():
        return ToxicityModel(
            np.empty(0, np.int32), np.empty(0, np.float32), -_LOGIT_LIMIT
        )
    sample_weights = (
        sample.population[sample.classes] / np.bincount(sample.classes)[sample.classes]
    )
    sample_weights /= sample_weights.min()

    pairs = generate_counterfactual_pairs(sample.texts, config.identity_terms)
    sentences = pa.array(
        (sentence for pair in pairs for sentence in pair), sample.texts.type
    )
    bow = _BagOfWords(pa.chunked_array([sample.texts, sentences]))
    num_labelled = len(sample.texts)
    scales = _compute_log_count_ratios(bow, is_toxic)

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights = params[:-1]
        word_odds = _logits_to_odds(bow.word_logits(scales * weights) + params[-1])
        odds = bow.sum_by_text(word_odds) + np.exp(-_LOGIT_LIMIT)
        logits = np.log(odds)
        logit_diffs = logits[num_labelled::2] - logits[num_labelled + 1 :: 2]
        loss = (
            sample_weights
            @ (np.log1p(odds[:num_labelled]) - is_toxic * logits[:num_labelled])
            + config.counterfactual_penalty * (logit_diffs @ logit_diffs) / 2
            + config.weight_penalty * (weights @ weights) / 2
        )
        label_grad = sample_weights * (1 - 1 / (1 + odds[:num_labelled]) - is_toxic)
        pair_grad = (
            config.counterfactual_penalty * np.outer(logit_diffs, [1, -1]).ravel()
        )
        word_grad = word_odds * bow.sum_by_word(
            np.concatenate([label_grad, pair_grad]) / odds
        )
        weight_grad = (
            scales * bow.sum_by_feature(word_grad) + config.weight_penalty * weights
        )
        return loss, np.append(weight_grad, word_grad.sum()).astype(np.float32)

    initial_params = np.zeros(len(bow.features) + 1, np.float32)
    initial_params[-1] = np.log(is_toxic.sum() / (bow.total_words + 1))
    params = minimise(objective, initial_params, config.max_steps)
    return ToxicityModel(bow.features, scales * params[:-1], float(params[-1]))


class _BagOfWords:
    """A sparse document-term count matrix and a sparse word-feature matrix."""

    def __init__(self, texts: pa.ChunkedArray):
        self._entries, features = _count_words(texts)
        is_used = np.zeros(_NUM_FEATURES, bool)
        is_used[features] = True
        self.features = np.flatnonzero(is_used)
        self._forms = [
            self.features.searchsorted(feature_ids).astype(np.int32)
            for feature_ids in features.T
        ]
        self._text_count = len(texts)
        self._word_count = len(features)
        self.total_words = sum(counts.sum() for *_, counts in self._entries)

    def uses_of_features(self, text_ids: np.ndarray) -> np.ndarray:
        """Count feature occurrences in the given texts, counting each word once per text."""
        text_mask = np.bincount(text_ids, minlength=self._text_count).astype(float)
        return self.sum_by_feature(self.sum_by_word(text_mask, with_repeats=False))

    def word_logits(self, weights: np.ndarray) -> np.ndarray:
        return sum(weights[feature_ids].astype(float) for feature_ids in self._forms)

    def sum_by_text(self, word_values: np.ndarray) -> np.ndarray:
        sums = np.zeros(self._text_count)
        for text_ids, word_ids, counts in self._entries:
            np.add.at(sums, text_ids, word_values[word_ids] * counts)
        return sums

    def sum_by_word(
        self, text_values: np.ndarray, with_repeats: bool = True
    ) -> np.ndarray:
        sums = np.zeros(self._word_count)
        for text_ids, word_ids, counts in self._entries:
            np.add.at(
                sums, word_ids, text_values[text_ids] * (counts if with_repeats else 1)
            )
        return sums

    def sum_by_feature(self, word_values: np.ndarray) -> np.ndarray:
        return sum(
            np.bincount(feature_ids, word_values, len(self.features))
            for feature_ids in self._forms
        )


def _count_words(texts: pa.ChunkedArray) -> tuple[list[np.ndarray], np.ndarray]:
    """Return (text id, word id, count) COO arrays per chunk, and the feature ids of each word."""
    hasher = WordHasher(_PREFIXES, _SUFFIXES)
    chunk_hashes, chunk_features, entries = [], [], []
    for rows in iter_text_chunks(texts):
        hashes, offsets = hasher(texts[rows], np.transpose)
        unique_hashes, first_indices, word_ids = np.unique(
            hashes[:, 0], return_index=True, return_inverse=True
        )
        text_ids = lengths_to_segment_ids(np.diff(offsets)) + rows.start
        packed_keys, counts = np.unique(text_ids << 32 | word_ids, return_counts=True)
        entries.append(
            np.array([packed_keys >> 32, packed_keys & 0xFFFFFFFF, counts], np.int32)
        )
        chunk_hashes.append(unique_hashes)
        chunk_features.append(_hashes_to_feature_indices(hashes[first_indices]))

    vocabulary = np.unique(np.concatenate(chunk_hashes))
    features = np.empty((len(vocabulary), chunk_features[0].shape[1]), np.int32)
    for unique_hashes, feature_ids, (_, word_ids, _) in zip(
        chunk_hashes, chunk_features, entries
    ):
        vocab_ids = vocabulary.searchsorted(unique_hashes)
        features[vocab_ids], word_ids[:] = feature_ids, vocab_ids[word_ids]
    return entries, features


def _compute_log_count_ratios(bow: _BagOfWords, is_toxic: np.ndarray) -> np.ndarray:
    """Compute each feature's toxic to non-toxic log-count ratio (Wang and Manning, 2012).

    Scaling by this ratio weakens regularization for discriminative features and strengthens it for
    those that only reflect a text's language or length. It matters most when there are few labels.
    """
    toxic_counts, non_toxic_counts = (
        bow.uses_of_features(np.flatnonzero(mask)) for mask in (is_toxic, ~is_toxic)
    )
    expected_counts = (
        non_toxic_counts * toxic_counts.sum() / max(non_toxic_counts.sum(), 1)
    )
    return np.log(
        (toxic_counts + 0.5) / (expected_counts + 0.5), dtype=np.float32
    ).clip(min=_LEAST_SCALE)


def _hashes_to_feature_indices(hashes: np.ndarray) -> np.ndarray:
    return (hashes & np.uint64(_NUM_FEATURES - 1)).astype(np.int32)


def _logits_to_odds(logits: np.ndarray) -> np.ndarray:
    return np.exp(np.minimum(logits, _LOGIT_LIMIT))
