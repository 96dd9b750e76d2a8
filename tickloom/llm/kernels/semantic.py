"""Latent semantic analysis (LSA) of texts and k-nearest-neighbour classification."""

import math
import string
from dataclasses import dataclass
from typing import Self
from zlib import crc32

import numpy as np

from tickloom.llm.kernels.arrays import normalize_rows

# Character classes. Lower-case letters and all non-ASCII bytes belong to an implicit class 0.
_CHAR_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    " \t",
    "\n\r",
    ".,;:'\"()-",
    "!?",
    "#$%&*+/<=>@[\\]^_`{|}~",
)
_BYTE_TO_CHAR_CLASS = bytes(
    sum(
        class_id
        for class_id, chars in enumerate(_CHAR_CLASSES, 1)
        if chr(byte) in chars
    )
    for byte in range(256)
)
_WORD_TERMS = 512
_SHAPE_TERMS = 8**3
_LEVELS = np.linspace(0, 1, 12)
_TIE_TOLERANCE = 1e-9
# Any two texts have high cosine similarity. This exponent lets a few close examples outweigh many distant ones.
_SHARPNESS = 16


def _layout_features(text: bytes, words: list[bytes]) -> np.ndarray:
    """Return soft-binned features for word count, unique word ratio, unique line ratio and mean word length."""
    lines = [line for line in text.split(b"\n") if line]
    n_words = max(len(words), 1)
    unique_ratios = len(set(words)) / n_words, len(set(lines)) / max(len(lines), 1)
    features = math.log2(n_words) / 12, *unique_ratios, len(text) / n_words / 16
    return np.exp(
        -(((np.minimum(features, 1)[:, None] - _LEVELS) * len(_LEVELS)) ** 2)
    ).ravel()


def term_counts(text: bytes) -> np.ndarray:
    """Vectorise a full text into three feature groups: hashed words, character class trigrams and layout bins."""
    words = text.lower().split()
    buckets = np.fromiter(map(crc32, words), np.int64, len(words)) % _WORD_TERMS
    char_classes = np.frombuffer(text.translate(_BYTE_TO_CHAR_CLASS), np.uint8).astype(
        np.uint16
    )
    trigrams = char_classes[:-2] << 6 | char_classes[1:-1] << 3 | char_classes[2:]
    counts = np.bincount(buckets, minlength=_WORD_TERMS), np.bincount(
        trigrams, minlength=_SHAPE_TERMS
    )
    return np.concatenate([*counts, _layout_features(text, words)], dtype=np.float32)


def _apply_tf_idf(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    """Apply TF-IDF with square-root term frequencies, normalising each feature group to equal weight."""
    feature_groups = np.split(
        np.sqrt(counts) * idf, [_WORD_TERMS, _WORD_TERMS + _SHAPE_TERMS], axis=1
    )
    return np.hstack([normalize_rows(group) for group in feature_groups])


@dataclass(frozen=True)
class KnnClassifier:
    """A k-NN classifier over labelled unit vectors in the latent space defined by `idf` and `basis`."""

    idf: np.ndarray
    basis: np.ndarray
    examples: np.ndarray
    labels: np.ndarray
    neighbours: int

    @classmethod
    def fit(
        cls, counts: np.ndarray, labels: np.ndarray, dimensions: int, neighbours: int
    ) -> Self:
        """Fit the latent space using the top right singular vectors of the training TF-IDF matrix."""
        idf = 1 + np.log(
            (1 + len(counts)) / (1 + np.count_nonzero(counts >= 0.5, axis=0))
        )
        blocks = np.array_split(counts, math.ceil(len(counts) / 512))
        gram = sum(
            rows.T @ rows for rows in (_apply_tf_idf(block, idf) for block in blocks)
        )
        eigenvalues, eigenvectors = np.linalg.eigh(gram)
        basis = eigenvectors[:, eigenvalues > _TIE_TOLERANCE * eigenvalues[-1]][
            :, -dimensions:
        ]
        examples = np.vstack(
            [normalize_rows(_apply_tf_idf(block, idf) @ basis) for block in blocks]
        )
        return cls(
            idf, basis, examples, labels.astype(float), min(neighbours, len(labels))
        )

    def scores(self, counts: np.ndarray) -> np.ndarray:
        """Return the similarity-weighted mean label of each row's k nearest examples, including all ties at rank k."""
        cosines = (
            normalize_rows(_apply_tf_idf(counts, self.idf) @ self.basis)
            @ self.examples.T
        )
        kth_cosine = np.partition(cosines, -self.neighbours, axis=1)[
            :, [-self.neighbours]
        ]
        row_idx, example_idx = np.nonzero(cosines >= kth_cosine - _TIE_TOLERANCE)
        weights = (
            np.maximum(cosines[row_idx, example_idx], _TIE_TOLERANCE) ** _SHARPNESS
        )
        return (
            np.bincount(row_idx, weights * self.labels[example_idx])
            / np.bincount(row_idx, weights)
        ).round(10)
