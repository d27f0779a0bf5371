"""An SVM word classifier using the Nyström approximation of the subsequence kernel.

A word's features are its kernel values against a small set of landmark words, whitened by the
landmark kernel matrix. A linear SVM on these features approximates the kernel SVM, and its
coefficients are projected back to one weight per landmark.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np

from closecall.llm.string_kernel import SubsequenceKernel

DECAY = 0.7
# A squared kernel is still a kernel. Squaring stops weak similarities to many landmarks adding up.
DEGREE = 2

WINDOW_SIZE = 24
WINDOWS_PER_BATCH = 10_000
MIN_EIGENVALUE = 1e-4
MAX_NEWTON_STEPS = 50


def split_into_windows(word: str) -> list[str]:
    """Split a long word into sliding windows with 50% overlap. A short word is a single window."""
    step = WINDOW_SIZE // 2
    return [
        word[start : start + WINDOW_SIZE]
        for start in range(0, max(len(word) - step, 1), step)
    ]


@dataclass(frozen=True)
class WordSvm:
    """A fitted SVM. With no landmarks, it classifies every word as negative."""

    landmarks: tuple[str, ...] = ()
    weights: tuple[float, ...] = ()
    bias: float = 0.0

    def margins(self, words: Sequence[str]) -> np.ndarray:
        """Return each word's maximum decision value over its windows, or -inf if it is empty."""
        margins = np.full(len(words), -np.inf)
        if not self.landmarks:
            return margins
        kernel = SubsequenceKernel(self.landmarks, DECAY)
        windows = [
            (i, window)
            for i, word in enumerate(words)
            if word
            for window in split_into_windows(word)
        ]
        for start in range(0, len(windows), WINDOWS_PER_BATCH):
            word_indices, texts = zip(
                *windows[start : start + WINDOWS_PER_BATCH], strict=True
            )
            scores = (
                kernel.similarities(texts) ** DEGREE @ np.array(self.weights)
                + self.bias
            )
            np.maximum.at(margins, list(word_indices), scores)
        return margins


def fit_word_svm(
    positives: Mapping[str, float],
    negatives: Mapping[str, float],
    landmarks: Sequence[str],
) -> WordSvm:
    """Fit on words of at most `WINDOW_SIZE` characters, mapped to their misclassification costs."""
    kernel = SubsequenceKernel(landmarks, DECAY)
    eigenvalues, eigenvectors = np.linalg.eigh(
        kernel.similarities(landmarks).astype(float) ** DEGREE
    )
    above_threshold = eigenvalues > MIN_EIGENVALUE
    whitening = eigenvectors[:, above_threshold] / np.sqrt(eigenvalues[above_threshold])

    features = kernel.similarities([*positives, *negatives]) ** DEGREE @ whitening
    labels = np.repeat([1.0, -1.0], [len(positives), len(negatives)])
    costs = np.array([*positives.values(), *negatives.values()], float)
    weights = _minimise_squared_hinge(
        np.c_[features, np.ones(len(labels))] * labels[:, None], costs
    )
    return WordSvm(
        tuple(landmarks), tuple((whitening @ weights[:-1]).tolist()), float(weights[-1])
    )


def _minimise_squared_hinge(
    signed_features: np.ndarray, costs: np.ndarray
) -> np.ndarray:
    """Solve the primal problem by Newton's method (Chapelle, 2007) with backtracking line search."""

    def objective(weights: np.ndarray) -> float:
        return (
            weights @ weights
            + costs @ np.maximum(1 - signed_features @ weights, 0) ** 2
        )

    weights = np.zeros(signed_features.shape[1])
    for _ in range(MAX_NEWTON_STEPS):
        is_support = signed_features @ weights < 1
        support_vectors = signed_features[is_support]
        weighted_support = support_vectors * costs[is_support, None]
        hessian = np.eye(len(weights)) + weighted_support.T @ support_vectors
        step = np.linalg.solve(hessian, weighted_support.sum(axis=0)) - weights
        if np.abs(step).max() < 1e-6:
            break
        current_loss = objective(weights)
        while objective(weights + step) > current_loss:
            step /= 2
        weights = weights + step
    return weights
