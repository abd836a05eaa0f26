"""Feature extraction, inference and training for the toxicity classifier.

Each word has two learned embeddings: one for the word itself and one summed over its character
n-grams, so that unseen inflections of an insult are still detected. Both use feature hashing.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from hazeline.llm import bigru
from hazeline.llm.arrays import RaggedArray, chunk_slices, concat_ranges, splitmix64
from hazeline.llm.words import (
    Words,
    as_bytes,
    is_ascii_letter,
    lower_ascii,
    split_words,
)

WINDOW_WORDS, STRIDE_WORDS = 40, 32
NGRAM_BYTES = (4, 6, 8)

_TABLE_BITS, _WIDTH, _HIDDEN = 20, 4, 12
_NGRAM_SCALE = np.float32(0.25)
_WINDOWS_AT_ONCE, _LETTERS_AT_ONCE = 512, 1 << 16


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters. Each step samples a fixed number of whole toxic and clean texts.

    In each step, a `word_dropout` fraction of words uses only n-grams, to simulate unseen words.
    """

    steps: int = 300
    toxic_per_step: int = 8
    clean_per_step: int = 16
    rate: float = 0.02
    embedding_rate: float = 0.5
    word_dropout: float = 0.5
    seed: int = 0


@dataclass(frozen=True)
class _Features:
    """Embedding table indices per word: one for the word itself and several for its n-grams."""

    words: np.ndarray
    ngrams: RaggedArray

    def take(self, rows: np.ndarray) -> "_Features":
        return _Features(self.words[rows], self.ngrams.take(rows))


@dataclass(frozen=True)
class ToxicityModel:
    """A trained network and its embedding tables, with a fixed size of about 32 MB."""

    network: bigru.Weights
    word_table: np.ndarray
    ngram_table: np.ndarray

    def score(self, texts: RaggedArray) -> np.ndarray:
        """Return each text's toxicity probability, pooled over its windows, or 0 without words."""
        words = _tokenize_words(texts)
        scores = np.zeros(len(texts))
        windows, counts = _build_windows(words.texts)
        if not counts.any():
            return scores
        rows = np.arange(len(words.vocabulary))
        chunks = chunk_slices(words.vocabulary.lengths, _LETTERS_AT_ONCE)
        embeddings = _append_padding_vector(
            [
                self.embed(_extract_features(words.vocabulary.take(rows[chunk])))
                for chunk in chunks
            ]
        )
        batches = np.array_split(windows, -(-counts.sum() // _WINDOWS_AT_ONCE), axis=1)
        outputs = [
            bigru.forward(self.network, embeddings.take(batch, axis=0))
            for batch in batches
        ]
        pooled, _ = bigru.pool(
            np.concatenate(outputs, axis=2), windows >= 0, counts[counts > 0]
        )
        scores[counts > 0] = bigru.sigmoid(
            pooled.astype(np.float64) + self.network["bias"]
        )
        return scores

    def embed(self, features: _Features) -> np.ndarray:
        """Return the input embedding for each word."""
        ngram_embeddings = self.ngram_table.take(features.ngrams.values, axis=0)
        ngram_sums = _NGRAM_SCALE * np.add.reduceat(
            ngram_embeddings, features.ngrams.offsets[:-1]
        )
        return np.tanh(
            np.hstack([self.word_table.take(features.words, axis=0), ngram_sums])
        )


def fit(
    texts: RaggedArray,
    labels: np.ndarray,
    config: TrainingConfig = TrainingConfig(),
    prior_odds: float | None = None,
) -> ToxicityModel:
    """Train a model on texts and their boolean toxicity labels.

    Toxic texts are oversampled. If the corpus's `prior_odds` are given, the bias corrects for this.
    Unless both classes occur among texts with words, the model gives all such texts the same score.
    """
    rng = np.random.default_rng(config.seed)
    tables = np.zeros((2, 1 << _TABLE_BITS, _WIDTH), np.float32)
    model = ToxicityModel(bigru.initial_weights(2 * _WIDTH, _HIDDEN, rng), *tables)
    words = _tokenize_words(texts)
    toxic_rows, clean_rows = (
        np.flatnonzero(mask & (words.texts.lengths > 0)) for mask in (labels, ~labels)
    )
    if not len(toxic_rows) or not len(clean_rows):
        model.network["head"][:] = 0
        model.network["bias"][:] = np.log(
            (len(toxic_rows) + 0.5) / (len(clean_rows) + 1)
        )
        return model

    features = _extract_features(words.vocabulary)
    _seed_embeddings(model, features, words.texts, labels)
    optimiser = bigru.Adam(model.network)
    for step in range(config.steps):
        strata = [
            (toxic_rows, config.toxic_per_step),
            (clean_rows, config.clean_per_step),
        ]
        rows = np.concatenate(
            [rng.choice(class_rows, count) for class_rows, count in strata]
        )
        batch = words.texts.take(rows)
        word_ids, inverse_indices = np.unique(batch.values, return_inverse=True)
        batch_features = features.take(word_ids)
        batch = RaggedArray(inverse_indices, batch.offsets)
        embeddings = model.embed(batch_features)
        keep_mask = rng.random(len(word_ids)) >= config.word_dropout
        embeddings[~keep_mask, :_WIDTH] = 0
        network_grads, embedding_grads = _compute_gradients(
            model, embeddings, batch, labels[rows]
        )

        decay = 1 - step / config.steps
        optimiser.step(network_grads, config.rate * decay)
        updates = (
            config.embedding_rate
            * decay
            * embedding_grads
            * (1 - embeddings * embeddings)
        )
        np.subtract.at(
            model.word_table,
            batch_features.words[keep_mask],
            updates[keep_mask, :_WIDTH],
        )
        ngram_updates = np.repeat(
            _NGRAM_SCALE * updates[:, _WIDTH:], batch_features.ngrams.lengths, axis=0
        )
        np.subtract.at(model.ngram_table, batch_features.ngrams.values, ngram_updates)
    if prior_odds:
        model.network["bias"] += np.log(
            prior_odds * config.clean_per_step / config.toxic_per_step
        )
    return model


def _compute_gradients(
    model: ToxicityModel, embeddings: np.ndarray, texts: RaggedArray, labels: np.ndarray
) -> tuple[bigru.Weights, np.ndarray]:
    """Return the mean cross-entropy gradients for the network weights and each word embedding."""
    (windows, counts), tape, padded = (
        _build_windows(texts),
        [],
        _append_padding_vector([embeddings]),
    )
    outputs = bigru.forward(model.network, padded[windows], tape)
    pooled, pool_grads = bigru.pool(outputs, windows >= 0, counts)
    logit_grads = (bigru.sigmoid(pooled + model.network["bias"]) - labels) / len(labels)
    network_grads, input_grads = bigru.backward(
        model.network, tape, pool_grads * np.repeat(logit_grads, counts)
    )
    network_grads["bias"] += logit_grads.sum()
    embedding_grads = np.zeros_like(padded)
    np.add.at(embedding_grads, windows, input_grads)
    return network_grads, embedding_grads[:-1]


def _seed_embeddings(
    model: ToxicityModel, features: _Features, texts: RaggedArray, labels: np.ndarray
) -> None:
    """Initialise the first dimension of each embedding from its naive Bayes log-likelihood ratio.

    Labels are document-level, so zero initialisation needs far more steps and labels to identify
    the few toxic words. A feature's first toxic text is discounted, and the log ratio must exceed 1
    by two standard errors, so rare and weak features start at 0.
    """
    counts = np.zeros((2, 2, 1 << _TABLE_BITS), np.float32)
    for row, label in enumerate(labels.astype(int)):
        doc_features = features.take(np.unique(texts[row]))
        counts[0, label][doc_features.words] += 1
        counts[1, label][doc_features.ngrams.values] += 1
    for table, (clean_counts, toxic_counts) in zip(
        (model.word_table, model.ngram_table), counts
    ):
        discounted_counts = np.maximum(toxic_counts - 1, 0.1)
        log_ratio = np.log(
            discounted_counts
            / (clean_counts + 1)
            * (clean_counts.sum() / toxic_counts.sum())
        )
        table[:, 0] = np.maximum(log_ratio - 1 - 2 / np.sqrt(discounted_counts), 0)


def _tokenize_words(texts: RaggedArray) -> Words:
    """Split texts into lowercase words on non-alphanumeric ASCII characters."""
    data = lower_ascii(texts).values
    is_word_byte = (
        is_ascii_letter(data) | (data - np.uint8(ord("0")) < 10) | (data >= 0x80)
    )
    words = split_words(
        RaggedArray(np.where(is_word_byte, data, np.uint8(ord(" "))), texts.offsets)
    )
    lowercased = pc.utf8_lower(words.vocabulary.to_arrow(pa.large_string()))
    return Words(RaggedArray.from_arrow(lowercased), words.texts)


def _extract_features(vocabulary: RaggedArray) -> _Features:
    """Hash each word and its byte n-grams to embedding table indices.

    N-grams start at every byte of the space-prefixed word and are truncated at its end.
    """
    shift = np.uint64(64 - _TABLE_BITS)
    hashes = np.fromiter(map(xxh3_64_intdigest, as_bytes(vocabulary)), np.uint64)
    prefixed = np.insert(vocabulary.values, vocabulary.offsets[:-1], ord(" "))
    lengths = vocabulary.lengths + 1
    remaining_bytes = np.repeat(np.cumsum(lengths), lengths) - np.arange(len(prefixed))
    byte_windows = np.ndarray(len(prefixed), "<u8", np.pad(prefixed, (0, 8)), strides=1)
    ngrams = np.empty((len(prefixed), len(NGRAM_BYTES)), np.int32)
    for column, size in enumerate(NGRAM_BYTES):
        unused_bits = (64 - 8 * np.minimum(remaining_bytes, size)).astype(np.uint64)
        ngrams[:, column] = splitmix64(byte_windows << unused_bits) >> shift
    ngram_indices = RaggedArray.of_lengths(ngrams.ravel(), lengths * len(NGRAM_BYTES))
    return _Features((hashes >> shift).astype(np.int32), ngram_indices)


def _build_windows(texts: RaggedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return sliding windows of word ids and the window count per text.

    Windows are indexed as `[step, window]` and padded with -1 past the end of the text.
    """
    overlap = WINDOW_WORDS - STRIDE_WORDS
    counts = np.maximum(-((overlap - texts.lengths) // STRIDE_WORDS), texts.lengths > 0)
    starts = np.repeat(texts.offsets[:-1], counts) + STRIDE_WORDS * concat_ranges(
        0, counts
    )
    positions = starts + np.arange(WINDOW_WORDS)[:, None]
    in_bounds = positions < np.repeat(texts.offsets[1:], counts)
    return np.where(in_bounds, texts.values[positions * in_bounds], -1), counts


def _append_padding_vector(vectors: list[np.ndarray]) -> np.ndarray:
    """Stack the vectors and append a zero vector for padding index -1."""
    return np.vstack([*vectors, np.zeros_like(vectors[0][:1])])
