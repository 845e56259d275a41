"""Language identification with a bidirectional recurrent network over UTF-8 bytes.

Each text is split into consecutive windows. The network predicts language probabilities for every
byte, and these are averaged over the document. Scoring takes a single pass with no shuffle.
"""

from collections.abc import Collection, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from newsflow.functions.values import ColumnOrName
from newsflow.llm import gru
from newsflow.llm.arrays import lengths_to_segment_ids, to_padded_matrix, concat_ranges
from newsflow.llm.sampling import LabelledSample, sample_labelled_texts
from newsflow.llm.texts import map_texts, to_utf8_buffer

UNDETERMINED = "und"

_LETTER_PATTERN = r"\pL"
_WINDOW_BYTES = 64
# Inference batch size, chosen so that the hidden states stay in the CPU cache.
_WINDOWS_PER_BATCH = 512


@dataclass(frozen=True)
class LanguageTrainingConfig:
    """Training sample limits, network size and training hyperparameters."""

    max_documents: int = 6000
    max_bytes: int = 32 * 1024**2
    units: int = 12
    updates: int = 400
    windows_per_update: int = 64
    rate: float = 0.03
    seed: int = 0


@dataclass(frozen=True)
class LanguageModel:
    """A trained network and the language label of each output class."""

    network: gru.Network
    languages: list[str]

    def identify(self, text: ColumnOrName) -> Column:
        """Return a struct of the full text's most likely `language` and its probability (`score`).

        Null texts and texts without letters get `und` with score 0, as does every text if the
        model had no training data. Ties are broken alphabetically.
        """
        return map_texts(text, lambda: self._identify, "language string, score double")

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return each text's language probabilities, averaged over its bytes (0 if it is empty)."""
        data, offsets = to_utf8_buffer(texts)
        text_lengths = np.diff(offsets)
        window_counts = -(-text_lengths // _WINDOW_BYTES)
        text_indices = lengths_to_segment_ids(window_counts)
        starts = offsets[text_indices] + concat_ranges(0, window_counts) * _WINDOW_BYTES
        ends = offsets[text_indices + 1]

        totals = np.zeros((len(texts), len(self.languages)))
        for batch_start in range(0, len(starts), _WINDOWS_PER_BATCH):
            batch = slice(batch_start, batch_start + _WINDOWS_PER_BATCH)
            windows = to_padded_matrix(
                data, starts[batch], ends[batch], _WINDOW_BYTES, gru.PADDING
            )
            window_sums = gru.predict_position_probabilities(self.network, windows).sum(
                axis=0
            )
            np.add.at(totals, text_indices[batch], window_sums.T.astype(float))
        return np.minimum(totals / np.maximum(text_lengths, 1)[:, None], 1)

    def _identify(self, texts: pa.Array) -> pa.Array:
        probabilities = self.probabilities(texts)
        predictions = np.array(self.languages)[probabilities.argmax(axis=1)]
        languages = np.where(
            pc.match_substring_regex(texts, _LETTER_PATTERN), predictions, UNDETERMINED
        )
        scores = np.where(languages == UNDETERMINED, 0.0, probabilities.max(axis=1))
        return pa.StructArray.from_arrays([languages, scores], ["language", "score"])


def fit_language_model(
    documents: DataFrame, config: LanguageTrainingConfig = LanguageTrainingConfig()
) -> LanguageModel:
    """Fit a model on a bounded sample of the documents (`doc_id`, `text`, `lang`).

    Rows with a null `lang` or `doc_id`, and texts without letters, are excluded from training.
    """
    labels_df = documents.select("doc_id", col("lang").cast("string").alias("label"))
    valid_df = documents.filter(col("text").rlike(_LETTER_PATTERN))
    sample = sample_labelled_texts(
        valid_df, labels_df, config.max_documents, config.max_bytes
    )
    return train_language_model(sample, config)


def train_language_model(
    sample: LabelledSample, config: LanguageTrainingConfig
) -> LanguageModel:
    """Train a network on random windows of the sample's texts, which must all be non-empty."""
    rng = np.random.default_rng(config.seed)
    if not len(sample.texts):
        return LanguageModel(gru.init_network(config.units, 1, rng), [UNDETERMINED])
    network = gru.init_network(config.units, len(sample.labels), rng)
    batches = _sample_window_batches(sample, config.windows_per_update, rng)
    gru.train(network, batches, config.updates, config.rate)
    return LanguageModel(network, sample.labels)


def filter_by_language(
    documents: DataFrame,
    model: LanguageModel,
    min_score: float = 0.4,
    languages: Collection[str] | None = None,
) -> DataFrame:
    """Keep rows whose `text` is in one of `languages` (default: any language the model knows).

    Texts without letters are dropped. Texts scoring below `min_score` are also dropped, unless the
    model had no training data. All columns are preserved, and duplicate rows are kept or dropped
    together. Empty input gives an empty result.
    """
    if languages is None and model.languages == [UNDETERMINED]:
        return documents.filter(col("text").rlike(_LETTER_PATTERN))
    prediction = model.identify("text")
    allowed_languages = set(model.languages if languages is None else languages) - {
        UNDETERMINED
    }
    return documents.filter(
        prediction["language"].isin(sorted(allowed_languages))
        & (prediction["score"] >= min_score)
    )


def _sample_window_batches(
    sample: LabelledSample, batch_size: int, rng: np.random.Generator
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of random windows and their class labels indefinitely.

    About a quarter of the windows are truncated to mimic the last window of a text.
    """
    data, offsets = to_utf8_buffer(sample.texts)
    while True:
        text_indices = rng.integers(len(sample.texts), size=batch_size)
        lengths = rng.integers(4, 4 * _WINDOW_BYTES, batch_size).clip(max=_WINDOW_BYTES)
        text_starts = offsets[text_indices]
        text_ends = offsets[text_indices + 1]
        starts = rng.integers(
            text_starts, np.maximum(text_ends - lengths, text_starts), endpoint=True
        )
        ends = np.minimum(starts + lengths, text_ends)
        yield to_padded_matrix(
            data, starts, ends, _WINDOW_BYTES, gru.PADDING
        ), sample.classes[text_indices]
