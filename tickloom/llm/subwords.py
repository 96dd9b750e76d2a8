"""A subword vocabulary as a unigram distribution over pieces."""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from typing import Self

import numpy as np
import pyarrow as pa
import sentencepiece

from tickloom.llm.columns import get_tokenizer_path
from tickloom.llm.kernels.lattice import Lattice, PieceTrie

# End-of-text token. Words never contain whitespace, so it cannot collide with one.
END = b"\n"

_WORD_START = "▁"
_WORD_BATCH_SIZE = 4096


@dataclass(frozen=True)
class SubwordVocabulary:
    """Subword pieces and their natural log probabilities. Words are prefixed with a space before segmentation."""

    trie: PieceTrie
    log_weights: np.ndarray

    @classmethod
    def load(cls, model_file: str | None = None) -> Self:
        """Load pieces and scores from a SentencePiece model.

        Unigram model scores are log probabilities. BPE model scores are integers (negated merge ranks) and are
        converted to probabilities using Zipf's law. The end token and any bytes missing from the vocabulary are added
        with the lowest probability, so any text can be segmented.
        """
        model = sentencepiece.SentencePieceProcessor(
            model_file=model_file or get_tokenizer_path("piece_bpe_32k.model")
        )
        special_token_checks = (
            model.is_control,
            model.is_unknown,
            model.is_unused,
            model.is_byte,
        )
        scores = {
            model.id_to_piece(piece_id)
            .replace(_WORD_START, " ")
            .encode(): model.get_score(piece_id)
            for piece_id in range(len(model))
            if not any(check(piece_id) for check in special_token_checks)
        }
        if all(score.is_integer() for score in scores.values()):
            scores = {
                piece: -math.log1p(min(abs(score), len(model)))
                for piece, score in scores.items()
            }
        return cls.from_scores(scores)

    @classmethod
    def from_scores(cls, scores: dict[bytes, float]) -> Self:
        """Build a vocabulary whose probabilities are the softmax of the piece scores."""
        scores = (
            dict.fromkeys((bytes([byte]) for byte in range(256)), min(scores.values()))
            | scores
        )
        weights = np.array(list(scores.values()))
        return cls(PieceTrie(list(scores)), weights - np.logaddexp.reduce(weights))

    def _lattices(self, tokens: pa.Array) -> Iterator[tuple[slice, Lattice]]:
        for start in range(0, len(tokens), _WORD_BATCH_SIZE):
            batch = slice(start, start + _WORD_BATCH_SIZE)
            yield batch, Lattice(
                self.trie,
                [
                    END if token == END else b" " + token
                    for token in tokens[batch].to_pylist()
                ],
            )

    def log10_probabilities(self, tokens: pa.Array) -> pa.Array:
        """Return each token's log10 probability, marginalized over all segmentations."""
        encoded = tokens.dictionary_encode()
        marginals = np.empty(len(encoded.dictionary))
        for batch, lattice in self._lattices(encoded.dictionary):
            marginals[batch] = lattice.log_marginals(self.log_weights)
        return pa.array(marginals[encoded.indices.to_numpy()] / math.log(10))

    def expected_uses(self, tokens: pa.Array, counts: np.ndarray) -> np.ndarray:
        """Return each piece's expected count over the segmentations of `tokens`, weighted by `counts`."""
        piece_counts = (
            lattice.expected_uses(self.log_weights, counts[batch])
            for batch, lattice in self._lattices(tokens)
        )
        return sum(piece_counts, np.zeros_like(self.log_weights))

    def adapted(self, piece_counts: np.ndarray, prior_count: float) -> Self:
        """Return a copy reweighted by `piece_counts` plus `prior_count` pseudocounts split by the current weights."""
        totals = np.maximum(
            piece_counts + prior_count * np.exp(self.log_weights), np.finfo(float).tiny
        )
        return replace(self, log_weights=np.log(totals) - math.log(totals.sum()))
