"""Language identification with a small byte-level convolutional network.

Bytes are embedded, convolved with filters of several widths, max-pooled and classified with a
softmax. The network takes fixed-length windows. Each text is split into consecutive windows, and
their predictions are averaged, weighted by the number of bytes in each window.

Edge cases: a text that is null or has no letters is labelled ``und`` with score 0, as is every
text if there was no training data. Rows with a null language or no letters are excluded from
training. Rows are predicted independently, regardless of id, and ties go to the language that
sorts first.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    greatest,
    lit,
    octet_length,
    pmod,
    substring,
    when,
    xxhash64,
)

from tillworks.llm.batches import (
    expand_counts,
    flatten_bytes,
    lengths_to_offsets,
    make_text_udf,
)
from tillworks.llm.frames import broadcast_if_small
from tillworks.sources.workspace import materialize_with_count

UNDETERMINED = "und"

_LETTER = r"\p{L}"
_PADDING = 256
_WINDOWS_PER_BATCH = 32
_WINDOWS_PER_EXCERPT = 8


@dataclass(frozen=True)
class TrainingConfig:
    """Network hyperparameters and size limits for the training sample.

    The sample has about ``rows_per_language`` rows per language and at most ``max_rows`` in total.
    Each row contributes one eight-window excerpt from a random offset in its text.
    """

    window: int = 128
    embedding: int = 8
    widths: tuple[int, ...] = (2, 3, 5)
    filters_per_width: int = 16
    rows_per_language: int = 1_000
    max_rows: int = 30_000
    steps: int = 700
    batch: int = 64
    learning_rate: float = 0.02
    seed: int = 0


class ByteNetwork:
    """A byte-level CNN with its weights and its forward and backward passes."""

    def __init__(self, languages: list[str], config: TrainingConfig):
        rng = np.random.default_rng(config.seed)
        self.languages = languages
        self.window = config.window
        self.widest = max(config.widths)
        widths = np.repeat(config.widths, config.filters_per_width)
        # All filters share one matrix; narrower filters are masked to zero beyond their width.
        self._extent = (
            np.arange(self.widest * config.embedding)
            < config.embedding * widths[:, None]
        )
        weights = {
            "embedding": rng.normal(0, 0.5, (_PADDING + 1, config.embedding)),
            "filters": rng.normal(0, 0.2, self._extent.shape) * self._extent,
            "output": rng.normal(0, 0.1, (len(widths), len(languages))),
            "bias": np.zeros(len(languages)),
        }
        self.weights = {
            name: values.astype(np.float32) for name, values in weights.items()
        }

    def windows(
        self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        """Extract padded byte windows with enough lookahead to cover every filter position."""
        indices = starts[:, None] + np.arange(self.window + self.widest - 1)
        byte_ids = data.take(indices, mode="clip").astype(np.intp)
        return np.where(indices < ends[:, None], byte_ids, _PADDING)

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Return class probabilities with one row per window and one column per language."""
        return self._classify(self._convolve(windows)[1].max(axis=0))

    def gradients(
        self, windows: np.ndarray, labels: np.ndarray
    ) -> dict[str, np.ndarray]:
        """Compute mean cross-entropy gradients, which flow only through each filter's argmax."""
        patches, activations = self._convolve(windows)
        max_idx = activations.argmax(axis=0)
        rows = np.arange(len(windows))[:, None]
        pooled = activations.max(axis=0)
        grad_logits = self._classify(pooled)
        grad_logits[rows[:, 0], labels] -= 1
        grad_logits /= len(windows)
        grad_pooled = grad_logits @ self.weights["output"].T
        byte_ids = windows[
            rows[..., None], max_idx[..., None] + np.arange(self.widest)
        ].ravel()
        grad_inputs = (grad_pooled[..., None] * self.weights["filters"]).reshape(
            len(byte_ids), -1
        )
        grad_embedding = [
            np.bincount(byte_ids, column, _PADDING + 1) for column in grad_inputs.T
        ]
        return {
            "embedding": np.stack(grad_embedding, axis=1),
            "filters": np.einsum("nf,nfk->fk", grad_pooled, patches[max_idx, rows])
            * self._extent,
            "output": pooled.T @ grad_logits,
            "bias": grad_logits.sum(axis=0),
        }

    def _convolve(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the input patches and filter activations, indexed by position, then window."""
        embedding = self.weights["embedding"]
        filters = self.weights["filters"]
        embedded = embedding.take(windows, axis=0).reshape(len(windows), -1)
        views = sliding_window_view(embedded, filters.shape[1], axis=1)[
            :, :: embedding.shape[1]
        ]
        patches = np.ascontiguousarray(views.transpose(1, 0, 2))
        activations = patches.reshape(-1, filters.shape[1]) @ filters.T
        return patches, activations.reshape(self.window, len(windows), -1)

    def _classify(self, pooled: np.ndarray) -> np.ndarray:
        logits = pooled @ self.weights["output"] + self.weights["bias"]
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def train_network(
    labelled_docs: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ByteNetwork:
    """Train a network with Adam on a bounded sample of ``doc_id, text, lang`` rows."""
    sample = _sample_excerpts(labelled_docs, config).toArrow()
    languages, labels = np.unique(
        np.array(sample["lang"].to_pylist(), object), return_inverse=True
    )
    network = ByteNetwork(languages.tolist(), config)
    if len(languages) < 2:
        return network

    data, offsets = flatten_bytes(sample["excerpt"].combine_chunks())
    rng = np.random.default_rng(config.seed)
    moments = {
        name: np.zeros((2, *values.shape)) for name, values in network.weights.items()
    }
    for step in range(1, config.steps + 1):
        rows = rng.integers(len(labels), size=config.batch)
        # Randomly truncate windows to mimic short texts and the partial last window of a text.
        lengths = rng.integers(4, 2 * config.window, size=config.batch)
        max_shift = np.maximum(offsets[rows + 1] - offsets[rows] - lengths, 0)
        starts = offsets[rows] + rng.integers(max_shift + 1)
        windows = network.windows(
            data, starts, np.minimum(starts + lengths, offsets[rows + 1])
        )
        lr = config.learning_rate * (1 - step / (config.steps + 1))
        for name, gradient in network.gradients(windows, labels[rows]).items():
            first_moment, second_moment = moments[name]
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient**2 - second_moment)
            denom = np.sqrt(second_moment / (1 - 0.99**step)) + 1e-8
            network.weights[name] -= lr * first_moment / (1 - 0.9**step) / denom
    return network


def identify_language(docs: DataFrame, network: ByteNetwork) -> DataFrame:
    """Add or replace ``lang_pred`` and its mean probability ``score``, without a shuffle."""

    def kernel(texts: pa.Array) -> pa.Array:
        probs = _language_probabilities(network, *flatten_bytes(texts))
        labels = pa.array([UNDETERMINED, *network.languages]).take(probs.argmax(axis=1))
        return pa.StructArray.from_arrays(
            [labels, probs.max(axis=1)], ["lang_pred", "score"]
        )

    predict_udf = make_text_udf(lambda: kernel, "lang_pred string, score double")
    prediction = predict_udf(when(col("text").rlike(_LETTER), col("text")))
    return docs.withColumns(
        {"lang_pred": prediction["lang_pred"], "score": prediction["score"]}
    )


def _sample_excerpts(labelled_docs: DataFrame, config: TrainingConfig) -> DataFrame:
    """Sample excerpts per language by hash, to avoid ranking a whole language in one task."""
    valid_docs = labelled_docs.select("doc_id", "text", "lang").dropna(subset="lang")
    valid_docs = valid_docs.filter(col("text").rlike(_LETTER))
    language_counts, n_languages = materialize_with_count(
        valid_docs.groupBy("lang").count()
    )
    n_bytes = _WINDOWS_PER_EXCERPT * config.window
    row_hash = xxhash64(lit(config.seed), "doc_id", "text")
    bucket = pmod(row_hash, col("count"))
    start = pmod(F.hash(row_hash), greatest(octet_length("text") - n_bytes + 1, lit(1)))
    excerpt = substring(col("text").cast("binary"), start + 1, n_bytes)
    return (
        valid_docs.join(broadcast_if_small(language_counts, n_languages), "lang")
        .filter(bucket < config.rows_per_language)
        .select("lang", bucket.alias("place"), excerpt.alias("excerpt"))
        .orderBy("place", "lang", "excerpt")
        .limit(config.max_rows)
    )


def _language_probabilities(
    network: ByteNetwork, data: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Return a row per text: 0 for ``und``, then each language's byte-weighted mean probability."""
    sizes = np.diff(offsets)
    text_probs = np.zeros((len(sizes), 1 + len(network.languages)))
    if not network.languages or not len(data):
        return text_probs
    window_counts = -(-sizes // network.window)
    text_idx, window_idx = expand_counts(window_counts)
    starts = offsets[text_idx] + window_idx * network.window
    ends = offsets[text_idx + 1]
    batches = (
        slice(i, i + _WINDOWS_PER_BATCH)
        for i in range(0, len(ends), _WINDOWS_PER_BATCH)
    )
    probs = [
        network.probabilities(network.windows(data, starts[b], ends[b]))
        for b in batches
    ]
    weights = np.minimum(ends - starts, network.window) / sizes[text_idx]
    window_offsets = lengths_to_offsets(window_counts)[:-1][sizes > 0]
    text_probs[sizes > 0, 1:] = np.add.reduceat(
        np.concatenate(probs) * weights[:, None], window_offsets
    )
    return np.minimum(text_probs, 1.0)
