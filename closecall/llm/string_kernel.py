"""The gap-weighted subsequence kernel (Lodhi et al., 2002) between words and fixed landmarks.

Similarity is based on shared subsequences of three characters. The characters need not be adjacent:
each skipped character multiplies the weight of an occurrence by `decay`, so an inserted character
only slightly reduces the similarity.

Shared subsequences are aggregated by their middle character. Each pair of equal characters
contributes the product of its left-context similarity and its right-context similarity.
"""

from collections.abc import Iterator, Sequence

import numpy as np

WORD_START, WORD_END = "\x02", "\x03"
CHARACTERS_PER_BATCH = 8192


def _group_by_length(words: Sequence[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of equal-length words as (indices, code points with boundary markers)."""
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    for length in np.unique(lengths):
        indices = np.flatnonzero(lengths == length)
        batch_size = CHARACTERS_PER_BATCH // (length + 2) + 1
        for start in range(0, len(indices), batch_size):
            batch = indices[start : start + batch_size]
            delimited = "".join(
                [WORD_START + words[index] + WORD_END for index in batch.tolist()]
            )
            codes = np.frombuffer(delimited.encode("utf-32-le"), "<u4")
            yield batch, codes.reshape(len(batch), length + 2)


class SubsequenceKernel:
    """Computes similarities in [0, 1] between arbitrary words and the given landmarks."""

    def __init__(self, landmarks: Sequence[str], decay: float):
        self.landmarks = tuple(landmarks)
        self.decay = decay
        self._alphabet = np.unique(
            [ord(c) for c in WORD_START + WORD_END + "".join(landmarks)]
        )
        contexts = [
            (np.repeat(batch, codes.shape[1] - 2), *self._contexts(codes))
            for batch, codes in _group_by_length(landmarks)
        ]
        landmark_ids, middles, left, right = map(
            np.concatenate, zip(*contexts, strict=True)
        )
        one_hot = np.eye(len(landmarks), dtype=np.float32)
        self._by_middle = {}
        for middle in np.unique(middles):
            mask = middles == middle
            self._by_middle[middle] = (
                left[mask].T,
                right[mask].T,
                one_hot[landmark_ids[mask]],
            )

    def similarities(self, words: Sequence[str]) -> np.ndarray:
        """Return the similarity matrix of shape (words, landmarks). Words must be non-empty."""
        result = np.empty((len(words), len(self.landmarks)), np.float32)
        for batch, codes in _group_by_length(words):
            middles, left, right = self._contexts(codes)
            char_scores = np.zeros((len(middles), len(self.landmarks)), np.float32)
            for middle, (
                landmark_left,
                landmark_right,
                one_hot,
            ) in self._by_middle.items():
                rows = np.flatnonzero(middles == middle)
                pair_scores = (left[rows] @ landmark_left) * (
                    right[rows] @ landmark_right
                )
                char_scores[rows] = pair_scores @ one_hot
            result[batch] = char_scores.reshape(
                len(batch), -1, len(self.landmarks)
            ).sum(axis=1)
        return result

    def _contexts(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each inner character with decay-weighted counts of its left and right contexts.

        The counts are normalised so that every word has a self-similarity of 1.
        """
        positions = np.arange(codes.shape[1])
        distance = positions[1:-1, None] - positions
        weights = (self.decay ** (np.abs(distance) - 1.0)).astype(np.float32)
        w_left = weights * (distance > 0)
        w_right = weights * (distance < 0)

        matches = (codes[:, :, None] == codes[:, None, :]).astype(np.float32)
        self_scores = (
            matches[:, 1:-1, 1:-1]
            * (w_left @ matches @ w_left.T)
            * (w_right @ matches @ w_right.T)
        )
        norms = np.sqrt(self_scores.sum(axis=(1, 2), keepdims=True))

        one_hot = (codes[:, :, None] == self._alphabet.astype(codes.dtype)).astype(
            np.float32
        )
        shape = (-1, len(self._alphabet))
        left = (w_left @ one_hot) / norms
        right = w_right @ one_hot
        return codes[:, 1:-1].ravel(), left.reshape(shape), right.reshape(shape)
