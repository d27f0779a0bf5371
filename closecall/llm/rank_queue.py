"""Byte-pair merging in near-linear time, even for very long pre-tokens."""

from collections.abc import Iterator, Mapping
from heapq import heappop, heappush

WORD_SHIFT = 8
WORD_MASK = (1 << WORD_SHIFT) - 1


class RankQueue:
    """A bucket priority queue of merge candidates, ordered by ascending rank and then position.

    Each rank has a bucket of positions. A bitmap marks the non-empty buckets and a summary bitmap
    marks its non-zero words, so the lowest rank is found with two find-first-set operations.
    """

    def __init__(self, n_ranks: int):
        self._buckets: list[list[int]] = [[] for _ in range(n_ranks)]
        self._words = [0] * ((n_ranks >> WORD_SHIFT) + 1)
        self._summary = 0

    def push(self, rank: int, position: int) -> None:
        heappush(self._buckets[rank], position)
        self._words[rank >> WORD_SHIFT] |= 1 << (rank & WORD_MASK)
        self._summary |= 1 << (rank >> WORD_SHIFT)

    def drain(self) -> Iterator[tuple[int, int]]:
        """Pop and yield (rank, position) until empty, including entries pushed during iteration."""
        buckets, words = self._buckets, self._words
        while summary := self._summary:
            word_bit = summary & -summary
            word_index = word_bit.bit_length() - 1
            rank_bit = words[word_index] & -words[word_index]
            rank = (word_index << WORD_SHIFT) + rank_bit.bit_length() - 1
            bucket = buckets[rank]
            position = heappop(bucket)
            if not bucket:
                words[word_index] ^= rank_bit
                if not words[word_index]:
                    self._summary ^= word_bit
            yield rank, position


class PairMerger:
    """Applies BPE merges to pre-tokens. The rank table must include every single-byte token."""

    def __init__(self, ranks: Mapping[bytes, int]):
        self._ranks = ranks
        self._lengths = {rank: len(token) for token, rank in ranks.items()}
        self._queue = RankQueue(max(ranks.values()) + 1)

    def merge(self, piece: bytes) -> list[int]:
        """Merge adjacent tokens until no merge applies, and return the resulting token ranks."""
        get_rank = self._ranks.get
        lengths = self._lengths
        push = self._queue.push
        if (piece_rank := get_rank(piece)) is not None:
            return [piece_rank]

        # Doubly linked list of tokens, indexed by each token's starting byte offset.
        size = len(piece)
        next_start = list(range(1, size + 1))
        prev_start = list(range(-1, size))
        for start in range(size - 1):
            if (rank := get_rank(piece[start : start + 2])) is not None:
                push(rank, start)

        for merged_rank, start in self._queue.drain():
            middle = next_start[start]
            # Skip stale entries, where either token has already been consumed by another merge.
            if (
                middle == size
                or (end := next_start[middle]) - start != lengths[merged_rank]
            ):
                continue
            next_start[start], next_start[middle], prev_start[end] = end, size, start
            if start and (rank := get_rank(piece[prev_start[start] : end])) is not None:
                push(rank, prev_start[start])
            if (
                end < size
                and (rank := get_rank(piece[start : next_start[end]])) is not None
            ):
                push(rank, start)

        ids, start = [], 0
        while start < size:
            ids.append(get_rank(piece[start : next_start[start]]))
            start = next_start[start]
        return ids
