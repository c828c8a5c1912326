"""Per-class interpolated Kneser-Ney models (Kneser and Ney, 1995) that back off to shared counts.

Each n-gram is packed into one integer with `SYMBOL_BITS` bits per symbol and the predicted symbol in the lowest bits.
"""

from dataclasses import dataclass

import numpy as np

from blockweir.llm.words import find_sorted

SYMBOL_BITS = 21
DISCOUNT = 0.75


@dataclass(frozen=True)
class _Order:
    """Discounted probabilities (`shares`) and backoff weights (`left_over`) for one n-gram order.

    Both tables end with a sentinel row, at index -1, for unseen n-grams or contexts.
    """

    grams: np.ndarray
    shares: np.ndarray
    contexts: np.ndarray
    left_over: np.ndarray

    @classmethod
    def of(cls, ngrams: np.ndarray, counts: np.ndarray) -> "_Order":
        """Build the tables from sorted n-grams and one column of counts per model."""
        contexts, starts, context_idx = np.unique(
            ngrams >> SYMBOL_BITS, return_index=True, return_inverse=True
        )
        discounted_probs = (
            np.maximum(counts - DISCOUNT, 0)
            / np.maximum(np.add.reduceat(counts, starts), 1)[context_idx]
        )
        backoff_weights = 1 - np.add.reduceat(discounted_probs, starts)
        padding = ((0, 1), (0, 0))
        return cls(
            ngrams,
            np.pad(discounted_probs, padding),
            contexts,
            np.pad(backoff_weights, padding, constant_values=1),
        )

    def interpolate(
        self, ngrams: np.ndarray, lower_order_probs: np.ndarray
    ) -> np.ndarray:
        return (
            self.shares[find_sorted(ngrams, self.grams)]
            + self.left_over[find_sorted(ngrams >> SYMBOL_BITS, self.contexts)]
            * lower_order_probs
        )


class ClassModels:
    """Language models with per-class counts for the highest order. Lower orders use continuation counts pooled over
    both classes, so an n-gram that is rare or unseen in one class backs off to the shared estimate.
    """

    def __init__(
        self, ngrams: np.ndarray, counts: np.ndarray, order: int, symbols: int
    ):
        sort_idx = np.argsort(ngrams)
        self._symbols = symbols
        self._orders = [_Order.of(ngrams[sort_idx], counts[sort_idx])]
        for length in range(order - 1, 0, -1):
            ngrams, continuation_counts = np.unique(
                _ngram_suffix(ngrams, length), return_counts=True
            )
            self._orders.insert(0, _Order.of(ngrams, continuation_counts[:, None]))

    def probabilities(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the per-class probability of each n-gram's last symbol given its context."""
        probs = np.full((len(ngrams), 1), 1 / self._symbols)
        for length, order in enumerate(self._orders, 1):
            probs = order.interpolate(_ngram_suffix(ngrams, length), probs)
        return probs


def _ngram_suffix(ngrams: np.ndarray, length: int) -> np.ndarray:
    return ngrams & (1 << SYMBOL_BITS * length) - 1
