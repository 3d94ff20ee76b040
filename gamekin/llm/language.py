"""Language identification by kernel ridge regression on a string kernel.

The kernel of two texts is the number of distinct character n-grams (of length up to ``max_ngram``) they share, divided
by the geometric mean of their distinct n-gram counts: the blended-spectrum presence kernel (Ionescu, Popescu and
Cahill, "String kernels for native language identification", 2016). The Nystrom method approximates it with a few
landmark texts, and a one-vs-rest regression is fitted for each language.

Because the kernel is an inner product of presence vectors, the landmarks and their coefficients are precomputed into a
weight matrix. Scoring a batch is then a single multiplication of its presence matrix by those weights.
"""

import unicodedata
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gamekin.kernels.arrays import flatten_lists
from gamekin.limits import parallelism
from gamekin.llm.batches import (
    sizes_to_offsets,
    lists,
    run_offsets,
    sliced_udf,
    struct_array,
)
from gamekin.operators.ranking import top_k
from gamekin.sources.workspace import checkpoint

UNDETERMINED = "und"
GRAM_BITS = 20
# A text is probably in an unknown language if the landmarks cover less than this fraction of its n-grams.
FAMILIAR_SHARE = 0.25
# Keep slices small: the presence matrix is dense, with one column per n-gram in the slice.
SLICE_LIMITS = {"max_bytes": 1 << 17, "max_rows": 128}
# Long texts are processed in chunks of this many characters to bound working memory.
RUN_CHARACTERS = 1 << 18


class Spectrum(NamedTuple):
    """The distinct hashed n-grams of a batch of texts, stored as a flat array plus a count per text."""

    grams: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, max_ngram: int) -> "Spectrum":
        """Extract n-grams after lowercasing and collapsing separators to one space. Texts without letters have none."""
        unique_keys = np.empty(0, np.uint32)
        for code_points, row_bits in _casefolded_chunks(texts, max_ngram):
            keys = [unique_keys]
            hashes = np.zeros(len(code_points) + 1, np.uint32)
            for offset in range(max_ngram):
                hashes = (
                    hashes[:-1] ^ (hashes[:-1] >> 15) ^ code_points[offset:]
                ) * np.uint32(0x9E3779B1)
                within_text = row_bits[: len(hashes)] == row_bits[offset:]
                keys.append(
                    (row_bits[offset:] | (hashes >> (32 - GRAM_BITS)))[within_text]
                )
            sorted_keys = np.sort(np.concatenate(keys))
            unique_keys = sorted_keys[run_offsets(sorted_keys)[:-1]]
        ngrams = (unique_keys & ((1 << GRAM_BITS) - 1)).astype(np.int32)
        return cls(ngrams, np.bincount(unique_keys >> GRAM_BITS, minlength=len(texts)))

    @property
    def rows(self) -> np.ndarray:
        """The row index of each entry in ``grams``."""
        return np.repeat(np.arange(len(self.sizes)), self.sizes)

    def vocabulary(self) -> np.ndarray:
        """Return the sorted distinct n-grams across all texts."""
        present = np.zeros(1 << GRAM_BITS, bool)
        present[self.grams] = True
        return np.flatnonzero(present)

    def presence(self, vocabulary: np.ndarray) -> np.ndarray:
        """Return the ``vocabulary`` columns of the texts' L2-normalized presence vectors."""
        matrix = np.zeros((len(self.sizes), len(vocabulary) + 1), np.float32)
        rows = self.rows
        matrix[rows, _build_vocabulary_index(vocabulary)[self.grams]] = (
            np.maximum(self.sizes, 1) ** -0.5
        )[rows]
        return matrix[:, :-1]

    def kernel(self, others: "Spectrum") -> np.ndarray:
        """Compute the kernel matrix between these texts and ``others``."""
        vocabulary = self.vocabulary()
        blocks = np.array_split(vocabulary, len(vocabulary) // 16_384 + 1)
        return sum(self.presence(block) @ others.presence(block).T for block in blocks)


@dataclass(frozen=True)
class LanguageModel:
    """A fitted classifier. Its size is bounded by the hash space and the number of languages, not by the corpus.

    Attributes:
        places: Maps each n-gram to its row in ``weights``. Out-of-vocabulary n-grams map to a final row of zeros.
        weights: Each n-gram's contribution to each language's logit.
    """

    languages: Sequence[str]
    longest: int
    places: np.ndarray
    weights: np.ndarray

    def predict(self, texts: pa.Array) -> pa.Array:
        """Return ``(lang_pred, score)`` for each text."""
        spectrum = Spectrum.of(texts, self.longest)
        labels = np.full(len(texts), len(self.languages))
        scores = np.zeros(len(texts))
        if self.languages:
            vocabulary = spectrum.vocabulary()
            has_letters = spectrum.sizes > 0
            weight_rows = self.places[vocabulary]
            factors = np.column_stack(
                [self.weights[weight_rows], weight_rows < len(self.weights) - 1]
            )
            products = (spectrum.presence(vocabulary) @ factors)[has_letters].astype(
                float
            )
            logits = products[:, :-1]
            coverage = products[:, -1] / np.sqrt(spectrum.sizes[has_letters])
            labels[has_letters] = logits.argmax(axis=1)
            scores[has_letters] = np.exp(_log_softmax(logits).max(axis=1)) * np.minimum(
                coverage / FAMILIAR_SHARE, 1
            )
        return struct_array(
            lang_pred=pa.array([*self.languages, UNDETERMINED]).take(labels),
            score=scores.round(4),
        )


def fit_language_model(
    labeled_df: DataFrame,
    *,
    sample_size: int = 4000,
    landmarks: int = 256,
    max_ngram: int = 4,
    ridge: float = 0.1,
) -> LanguageModel:
    """Fit a model on the ``text`` and ``lang`` columns of a sample of the rows. Other columns are ignored.

    Rows with no language or no letters are dropped, and the rest are deduplicated. If no rows remain, the model has
    no languages.

    Args:
        sample_size: Maximum number of texts to train on, each used in full. Texts are sampled by hash, round-robin
            across languages, so rare languages are represented as well as possible. Allow a few hundred per language.
        landmarks: Number of sampled texts used for the kernel approximation. Allow at least ten per language.
        ridge: L2 penalty on the regression weights.
    """
    spark = labeled_df.sparkSession
    sample_df = checkpoint(
        _balanced_sample(labeled_df, sample_size).repartition(
            parallelism(spark), "draw"
        )
    )

    def extract_ngrams(texts: pa.Array) -> pa.Array:
        spectrum = Spectrum.of(texts, max_ngram)
        return lists(sizes_to_offsets(spectrum.sizes), spectrum.grams)

    landmarks_df = sample_df.orderBy("rank", "lang").limit(landmarks)
    landmark_spectrum = Spectrum(
        *flatten_lists(
            landmarks_df.select(
                sliced_udf(extract_ngrams, "array<int>", **SLICE_LIMITS)("text")
            ).toArrow()[0]
        )
    )
    vocabulary = landmark_spectrum.vocabulary()
    num_landmarks = len(landmark_spectrum.sizes)
    if not num_landmarks:
        return LanguageModel(
            (),
            max_ngram,
            _build_vocabulary_index(vocabulary),
            np.zeros((1, 0), np.float32),
        )
    broadcast_landmarks = spark.sparkContext.broadcast(tuple(landmark_spectrum))

    def compute_kernel_rows(texts: pa.Array) -> pa.Array:
        kernel = Spectrum.of(texts, max_ngram).kernel(
            Spectrum(*broadcast_landmarks.value)
        )
        return lists(np.arange(len(texts) + 1) * num_landmarks, kernel.ravel())

    kernel_df = sample_df.select(
        "rank",
        "lang",
        sliced_udf(compute_kernel_rows, "array<float>", **SLICE_LIMITS)("text").alias(
            "kernel"
        ),
    )
    training_table = kernel_df.toArrow().sort_by(
        [("rank", "ascending"), ("lang", "ascending")]
    )
    languages, labels = np.unique(
        training_table["lang"].to_numpy(), return_inverse=True
    )
    kernel = (
        flatten_lists(training_table["kernel"])[0]
        .reshape(-1, num_landmarks)
        .astype(float)
    )
    coefficients = (
        _fit_kernel_ridge(kernel, np.eye(len(languages))[labels], ridge)
        / np.sqrt(landmark_spectrum.sizes)[:, None]
    )

    vocab_index = _build_vocabulary_index(vocabulary)
    weights = np.zeros((len(vocabulary) + 1, len(languages)), np.float32)
    for ngrams, contribution in zip(
        np.split(landmark_spectrum.grams, np.cumsum(landmark_spectrum.sizes)[:-1]),
        coefficients,
        strict=True,
    ):
        weights[vocab_index[ngrams]] += contribution
    return LanguageModel(languages.tolist(), max_ngram, vocab_index, weights)


def identify_languages(documents_df: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and a ``score`` between 0 and 1, predicted from the ``text`` column alone.

    The score is the predicted language's probability among the known languages, scaled down when the model covers few
    of the text's n-grams. Ties are broken by language name. Null texts and texts without letters get ``und`` and 0, as
    does every text if the model has no languages. Rows are scored independently and without truncation, and empty
    input gives empty output. No shuffle is needed. Other columns pass through, unless an output column replaces them.
    """
    broadcast_model = documents_df.sparkSession.sparkContext.broadcast(vars(model))

    def predict(texts: pa.Array) -> pa.Array:
        return LanguageModel(**broadcast_model.value).predict(texts)

    prediction = sliced_udf(
        predict, "struct<lang_pred: string, score: double>", **SLICE_LIMITS
    )("text")
    return documents_df.withColumns(
        {"lang_pred": prediction["lang_pred"], "score": prediction["score"]}
    )


def _balanced_sample(labeled_df: DataFrame, sample_size: int) -> DataFrame:
    """Return a stratified sample as ``(lang, draw, rank, text)``. Sampling hashes avoids shuffling unselected texts."""
    valid_df = labeled_df.filter(
        F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")
    )
    hashed_df = valid_df.select(
        F.col("lang").cast("string"), "text", F.xxhash64("text").alias("draw")
    )
    ranked_df = top_k(
        hashed_df.select("lang", "draw").distinct(), ["lang"], ["draw"], sample_size
    )
    sample_keys_df = F.broadcast(ranked_df.orderBy("rank", "lang").limit(sample_size))
    return (
        hashed_df.join(sample_keys_df, ["lang", "draw"])
        .groupBy("lang", "draw", "rank")
        .agg(F.min("text").alias("text"))
    )


def _fit_kernel_ridge(
    kernel: np.ndarray, targets: np.ndarray, ridge: float
) -> np.ndarray:
    """Return the landmark-by-language coefficient matrix. The landmarks must be the first rows of ``kernel``."""
    eigenvalues, eigenvectors = np.linalg.eigh(kernel[: kernel.shape[1]])
    # Drop near-zero eigenvalues: duplicate landmarks make the kernel matrix rank-deficient.
    basis = eigenvectors[:, eigenvalues > 1e-4] / np.sqrt(
        eigenvalues[eigenvalues > 1e-4]
    )
    features = kernel @ basis
    ridge_inverse = np.linalg.solve(
        features.T @ features + ridge * np.eye(basis.shape[1]), features.T
    )
    weights = ridge_inverse @ targets

    # Temperature scaling: pick the scale that minimizes the cross-entropy of the leave-one-out (LOO) predictions.
    leverage = np.einsum("ij,ji->i", features, ridge_inverse)[:, None]
    loo_logits = (features @ weights - leverage * targets) / (1 - leverage)
    smoothed_targets = (targets * len(targets) + 1) / (len(targets) + targets.shape[1])
    scale = max(
        np.geomspace(1, 64, 25),
        key=lambda candidate: (
            smoothed_targets * _log_softmax(candidate * loo_logits)
        ).sum(),
    )
    return scale * basis @ weights


def _log_softmax(logits: np.ndarray) -> np.ndarray:
    return logits - np.logaddexp.reduce(logits, axis=1, keepdims=True)


def _build_vocabulary_index(vocabulary: np.ndarray) -> np.ndarray:
    """Map every possible n-gram hash to its index in ``vocabulary``, or to ``len(vocabulary)`` if it is absent."""
    vocab_index = np.full(1 << GRAM_BITS, len(vocabulary), np.int32)
    vocab_index[vocabulary] = np.arange(len(vocabulary))
    return vocab_index


def _casefolded_chunks(
    texts: pa.Array, overlap: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield overlapping chunks of case-folded code points, with their row indices shifted left by ``GRAM_BITS``."""
    decoded = (
        (text or b"").decode(errors="replace")
        for text in texts.cast(pa.binary()).to_pylist()
    )
    padded = [f" {text} " if any(map(str.isalpha, text)) else "" for text in decoded]
    joined = "".join(padded)
    offsets = sizes_to_offsets([len(text) for text in padded])
    shifted_row_ids = np.arange(len(padded), dtype=np.uint32) << GRAM_BITS
    code_points = row_bits = np.empty(0, np.uint32)
    for start in range(0, len(joined), RUN_CHARACTERS):
        chunk = np.frombuffer(
            joined[start : start + RUN_CHARACTERS].encode("utf-32-le"), "<u4"
        )
        casefold_table = np.bincount(chunk).astype(np.uint32)
        unique_code_points = np.flatnonzero(casefold_table)
        casefold_table[unique_code_points] = [
            _casefold_code_point(code_point)
            for code_point in unique_code_points.tolist()
        ]
        code_points = np.concatenate([code_points[-overlap:], casefold_table[chunk]])
        row_bits = np.concatenate(
            [
                row_bits[-overlap:],
                np.repeat(
                    shifted_row_ids, np.diff(offsets.clip(start, start + len(chunk)))
                ),
            ]
        )
        repeated_space = np.zeros(len(code_points), bool)
        repeated_space[1:] = (
            (code_points[1:] == ord(" "))
            & (code_points[:-1] == ord(" "))
            & (row_bits[1:] == row_bits[:-1])
        )
        code_points = code_points[~repeated_space]
        row_bits = row_bits[~repeated_space]
        yield code_points, row_bits


def _casefold_code_point(code_point: int) -> int:
    character = chr(code_point)
    return ord(
        character.lower()[0] if unicodedata.category(character)[0] in "LM" else " "
    )
