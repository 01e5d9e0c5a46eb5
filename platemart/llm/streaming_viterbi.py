"""Streaming Viterbi segmentation of characters into pieces, keeping only uncommitted paths in memory."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from functools import lru_cache

# A partial segmentation, stored as ``[backpointer, last piece, score, end offset]``.
Path = list
# A path and the characters read since its end, which form a prefix of some piece.
Opening = tuple[Path, str]
_BEFORE, _PIECE, _SCORE, _END = range(4)
# SentencePiece scores an out-of-vocabulary character this far below the least likely piece.
_UNKNOWN_PENALTY = 10.0
_PAIR_CACHE_SIZE = 2**18


class Segmenter:
    """Keeps the best path to each boundary from which a piece could still extend to the next character. This window
    is never wider than the longest piece. Once the backpointers of all its paths converge on one boundary, later
    input cannot change the pieces before it, so they are committed.
    """

    def __init__(self, scores: Mapping[str, float]):
        self._scores = dict(scores)
        # Intern the prefixes, so that all paths share one string object for each.
        self._prefixes = {
            piece[:length]: piece[:length]
            for piece in scores
            for length in range(1, len(piece) + 1)
        }
        self._longest = max(map(len, scores), default=1)

    def pieces(self, characters: Iterable[str]) -> Iterator[str]:
        """Yield each piece of the best path soon after it is final. An unknown character becomes its own piece."""
        get_prefix = self._prefixes.get
        max_length = self._longest
        extend = self._extend
        best, next_check = [None, "", 0.0, 0], max_length
        window: list[Opening] = []
        for end, character in enumerate(characters, 1):
            window = [
                (path, extended)
                for path, prefix in window
                if (extended := get_prefix(prefix + character))
            ]
            window.append((best, character))
            best = extend(window, end)
            if end > next_check:
                committed = _longest_common_prefix([path for path, _ in window])
                yield from _commit(committed)
                # Paths may never converge on periodic text. Exponential backoff keeps the running time linear.
                next_check = committed[_END] + max(
                    max_length, 2 * (end - committed[_END])
                )
        yield from _commit(best)

    def _extend(self, window: Sequence[Opening], end: int) -> Path:
        """Return the best path to ``end`` that extends a path in the window by one complete piece."""
        raise NotImplementedError


class UnigramSegmenter(Segmenter):
    """Maximises the sum of the piece scores, which are log probabilities. Ties go to the longer last piece."""

    def __init__(self, scores: Mapping[str, float]):
        super().__init__(scores)
        self._unknown = min(scores.values(), default=0.0) - _UNKNOWN_PENALTY

    def _extend(self, window: Sequence[Opening], end: int) -> Path:
        best = [None, "", -math.inf, end]
        for path, piece in window:
            score = path[_SCORE] + self._scores.get(
                piece, self._unknown if len(piece) == 1 else -math.inf
            )
            if score > best[_SCORE]:
                best = [path, piece, score, end]
        return best


class MergeSegmenter(Segmenter):
    """BPE segmenter. Scores are merge priorities and cannot be summed, so paths are chosen by valid transitions.

    BPE produces a given sequence of pieces if and only if every adjacent pair, encoded in isolation, yields those
    same two pieces (Berglund and van der Merwe, 2023). Disallowing all other transitions leaves exactly one path to
    each boundary, which is the BPE segmentation.
    """

    def __init__(self, scores: Mapping[str, float]):
        super().__init__(scores)
        self._may_follow = lru_cache(_PAIR_CACHE_SIZE)(self._stay_apart)

    def _extend(self, window: Sequence[Opening], end: int) -> Path:
        for path, piece in window:
            if (
                len(piece) == 1
                or piece in self._scores
                and self._may_follow(path[_PIECE], piece)
            ):
                break
        return [path, piece, 0.0, end]

    def _stay_apart(self, left: str, right: str) -> bool:
        get_priority = self._scores.get
        no_merge = -math.inf
        symbols = list(left + right)
        priorities = [
            get_priority(first + second, no_merge)
            for first, second in zip(symbols, symbols[1:])
        ]
        while priorities and (max_priority := max(priorities)) > no_merge:
            i = priorities.index(max_priority)
            symbols[i] += symbols.pop(i + 1)
            del priorities[i]
            if i:
                priorities[i - 1] = get_priority(symbols[i - 1] + symbols[i], no_merge)
            if i < len(priorities):
                priorities[i] = get_priority(symbols[i] + symbols[i + 1], no_merge)
        return symbols[-1] == right


def _longest_common_prefix(paths: Sequence[Path]) -> Path:
    """Return the longest path that is a prefix of all the given paths."""
    ancestor, *others = paths
    for other in others:
        while ancestor is not other:
            if ancestor[_END] > other[_END]:
                ancestor = ancestor[_BEFORE]
            else:
                other = other[_BEFORE]
    return ancestor


def _commit(path: Path) -> list[str]:
    """Return the path's pieces since the last commit, and clear its backpointer to free the earlier nodes."""
    pieces, node = [], path
    while node[_BEFORE] is not None:
        pieces.append(node[_PIECE])
        node = node[_BEFORE]
    path[_BEFORE] = None
    return pieces[::-1]
