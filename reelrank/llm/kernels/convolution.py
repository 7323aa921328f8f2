"""Training and inference for a small convolutional network over hashed word embeddings (Kim, 2014)."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from reelrank.kernels.arrays import run_starts
from reelrank.llm.kernels.learning import Adagrad, minibatches, sigmoid
from reelrank.llm.kernels.ragged import Ragged
from reelrank.llm.kernels.text import Texts, iter_slices

HASH_BITS = 18
DIMENSIONS = 8
FILTER_WIDTHS = (1, 2, 3)
FILTERS_PER_WIDTH = 8
# A word vector sums the embeddings of the word and its prefixes, so the model generalizes to unseen inflections.
STEM_BYTES = (4, 5, 6, 7)

_MAX_FILTER_WIDTH = max(FILTER_WIDTHS)
_WINDOWS_PER_BATCH = 1 << 15
_PRIOR_TEXTS = 8
_RANDOM_INIT_FILTERS = 2


@dataclass(frozen=True)
class Words:
    """Tokenized texts. `sequence` indexes the feature hashes in `pieces`, whose row 0 is the padding token."""

    sequence: Ragged
    pieces: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> "Words":
        """Tokenize texts. Each distinct word gets a row with its hash, then its prefix hashes (0 if too short)."""
        texts = Texts(pc.utf8_lower(column))
        terms = texts.terms()
        encoded = pa.array(texts.hashes(terms).values).dictionary_encode()
        token_ids = np.asarray(encoded.indices)
        hashes = np.asarray(encoded.dictionary)
        term_indices = np.empty(len(hashes), np.int64)
        term_indices[token_ids] = np.arange(len(token_ids))
        starts = terms.starts.values[term_indices]
        lengths = terms.lengths[term_indices]
        prefix_hashes = [
            ~texts.short_hashes(starts, np.full_like(starts, size)) * (lengths >= size)
            for size in STEM_BYTES
        ]
        features = np.pad(np.column_stack([hashes, *prefix_hashes]), ((1, 0), (0, 0)))
        return cls(
            Ragged(token_ids + 1, terms.starts.sizes).padded(_MAX_FILTER_WIDTH),
            features,
        )

    def piece_sets(self) -> Ragged:
        """Return the distinct feature hashes of each text."""
        words = self.sequence.distinct()
        features = Ragged(
            self.pieces[words.values].ravel(), words.sizes * self.pieces.shape[1]
        )
        return features.where(features.values != 0).distinct()


@dataclass(frozen=True)
class TextCNN:
    """Text classifier with embeddings, filters of several widths, max pooling, ReLU and a single output.

    Each hash maps to a slot in `embeddings`, and `owners` stores the hash assigned to each slot. All other hashes
    map to the last row, which is zero. Without this check, one benign word colliding with a toxic word could
    determine the prediction for a long text.
    """

    owners: np.ndarray
    embeddings: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    def logits(self, column: pa.Array) -> np.ndarray:
        words = Words.of(column)
        vectors = self.embeddings[self.slots(words.pieces)].sum(axis=1)
        padded_ids = np.pad(words.sequence.values, (0, _MAX_FILTER_WIDTH - 1))
        doc_indices = words.sequence.owners
        pooled = np.zeros((len(column), len(self.filters)), np.float32)
        for offset in range(0, len(doc_indices), _WINDOWS_PER_BATCH):
            batch_docs = doc_indices[offset : offset + _WINDOWS_PER_BATCH]
            feature_maps = (
                self.filters
                @ _build_window_vectors(
                    vectors,
                    padded_ids[
                        offset : offset + len(batch_docs) + _MAX_FILTER_WIDTH - 1
                    ],
                ).T
            )
            starts = run_starts(batch_docs)
            pooled[batch_docs[starts]] = np.maximum(
                pooled[batch_docs[starts]],
                np.maximum.reduceat(feature_maps, starts, axis=1).T,
            )
        return (np.maximum(pooled + self.filter_bias, 0) * self.output).sum(
            axis=1
        ) + self.output_bias

    def slots(self, features: np.ndarray) -> np.ndarray:
        slots = _embedding_indices(features)
        return np.where(
            (self.owners[slots] == features) & (features != 0), slots, len(self.owners)
        )


def fit(texts: pa.Array, labels: np.ndarray, epochs: int, seed: int) -> TextCNN:
    """Train a TextCNN by backpropagation. Each filter's gradient flows only through its max-pooled window."""
    network = _init_network(texts, labels, seed)
    embedding_opt = Adagrad(network.embeddings, rate=0.05, damping=1.0)
    filter_opt = Adagrad(network.filters, rate=0.05)
    filter_bias_opt = Adagrad(network.filter_bias, rate=0.1)
    output_opt = Adagrad(network.output, rate=0.1)
    output_bias_opt = Adagrad(network.output_bias, rate=0.5)
    filter_mask = _build_filter_mask()
    for batch in minibatches(np.arange(len(labels)), epochs, seed):
        words = Words.of(texts.take(batch))
        slots = network.slots(words.pieces)
        padded_ids = np.pad(words.sequence.values, (0, _MAX_FILTER_WIDTH - 1))
        windows = _build_window_vectors(
            network.embeddings[slots].sum(axis=1), padded_ids
        )
        feature_maps = network.filters @ windows.T
        starts = words.sequence.starts
        max_indices = (
            np.stack(
                [part.argmax(axis=1) for part in np.hsplit(feature_maps, starts[1:])]
            )
            + starts[:, None]
        )
        hidden = np.maximum(
            np.take_along_axis(feature_maps.T, max_indices, axis=0)
            + network.filter_bias,
            0,
        )

        errors = sigmoid(hidden @ network.output + network.output_bias) - labels[batch]
        pooled_grad = errors[:, None] * network.output * (hidden > 0)
        active_slots = slots[
            padded_ids[max_indices[:, :, None] + np.arange(_MAX_FILTER_WIDTH)]
        ].ravel()
        embedding_grad = (
            (pooled_grad[:, :, None] * network.filters)
            .reshape(-1, DIMENSIONS)
            .repeat(slots.shape[1], axis=0)
        )
        in_vocab = active_slots < len(network.owners)
        embedding_opt.sparse_step(active_slots[in_vocab], embedding_grad[in_vocab])
        filter_opt.step(
            np.einsum("tf,tfw->fw", pooled_grad, windows[max_indices]) * filter_mask
        )
        filter_bias_opt.step(pooled_grad.sum(axis=0))
        output_opt.step(errors @ hidden)
        output_bias_opt.step(errors.sum())
    return network


def _init_network(texts: pa.Array, labels: np.ndarray, seed: int) -> TextCNN:
    """Initialize the first embedding dimension with feature log-odds, and most filters to respond to it.

    With purely random initialization, max pooling would rarely select the few informative words in a long text. The
    remaining filters of each width start random, to learn phrases whose words are uninformative individually.
    """
    rng = np.random.default_rng(seed)
    features, log_odds = _compute_feature_log_odds(texts, labels)
    magnitude_order = np.argsort(-np.abs(log_odds), kind="stable")
    slots, first_indices = np.unique(
        _embedding_indices(features[magnitude_order]), return_index=True
    )
    slot_hashes = np.zeros(1 << HASH_BITS, np.uint64)
    slot_hashes[slots] = features[magnitude_order[first_indices]]
    embeddings = np.zeros((len(slot_hashes) + 1, DIMENSIONS), np.float32)
    embeddings[slots] = rng.normal(0, 0.05, (len(slots), DIMENSIONS))
    embeddings[slots, 0] = log_odds[magnitude_order[first_indices]]

    filter_mask = _build_filter_mask()
    uses_log_odds = (
        np.arange(len(filter_mask)) % FILTERS_PER_WIDTH >= _RANDOM_INIT_FILTERS
    )
    filters = rng.normal(0, 0.05, filter_mask.shape)
    filters[:, 0] += 0.3 * uses_log_odds
    filter_bias = -rng.uniform(0, 1.5, len(filters)) * uses_log_odds
    output_weights = np.full(len(filters), 0.1)
    dense_params = (
        filters * filter_mask,
        filter_bias,
        output_weights,
        np.full(1, -2.0),
    )
    return TextCNN(
        slot_hashes,
        embeddings,
        *(weights.astype(np.float32) for weights in dense_params)
    )


def _compute_feature_log_odds(
    texts: pa.Array, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the features found in multiple texts and their log-odds ratios for label 1, shrunk for rare features."""
    features, counts = np.zeros(0, np.uint64), np.zeros((2, 0))
    for rows in iter_slices(texts, 2**21):
        feature_sets = Words.of(texts[rows]).piece_sets()
        feature_labels = labels[rows][feature_sets.owners]
        features, inverse = np.unique(
            np.concatenate([features, feature_sets.values]), return_inverse=True
        )
        counts = np.stack(
            [
                np.bincount(
                    inverse, np.concatenate([counts[label], feature_labels == label])
                )
                for label in (0, 1)
            ]
        )
    is_shared = counts.sum(axis=0) > 1
    positive_rate = (labels.sum() + 1) / (len(labels) + 2)
    negative, positive = (
        counts[:, is_shared] / [[1 - positive_rate], [positive_rate]]
        + _PRIOR_TEXTS / positive_rate / 2
    )
    return features[is_shared], np.log(positive / negative)


def _build_filter_mask() -> np.ndarray:
    """Build a mask over the widest window that restricts each filter to its own width."""
    widths = np.repeat(FILTER_WIDTHS, FILTERS_PER_WIDTH)
    return np.arange(_MAX_FILTER_WIDTH * DIMENSIONS) < widths[:, None] * DIMENSIONS


def _embedding_indices(features: np.ndarray) -> np.ndarray:
    return (features >> (64 - HASH_BITS)).astype(np.int64)


def _build_window_vectors(vectors: np.ndarray, token_ids: np.ndarray) -> np.ndarray:
    """Concatenate the word vectors in each sliding window."""
    return vectors.take(
        sliding_window_view(token_ids, _MAX_FILTER_WIDTH), axis=0
    ).reshape(-1, _MAX_FILTER_WIDTH * DIMENSIONS)
