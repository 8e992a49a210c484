"""Streaming Viterbi search over the lattice of vocabulary pieces."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from functools import lru_cache
from itertools import pairwise

# Best path ending at a boundary, as (score, last piece). The length of the piece serves as the backpointer.
Path = tuple[float, str]

# An out-of-vocabulary character scores this much below the lowest-scoring piece, as in SentencePiece.
_UNKNOWN_PENALTY = 10.0


class UnigramLattice:
    """Segments text to maximize the sum of piece scores. Ties go to the longer last piece."""

    def __init__(self, scores: Mapping[str, float]):
        self._scores = scores
        self._unknown = min(scores.values()) - _UNKNOWN_PENALTY
        self._longest = max(map(len, scores))
        prefixes = {
            piece[:size] for piece in scores for size in range(1, len(piece) + 1)
        }
        self._endings = {
            prefix: [
                prefix[start:]
                for start in range(len(prefix) - 1)
                if prefix[start:] in scores
            ]
            + [prefix[-1]]
            for prefix in prefixes
        }

    def segment(self, characters: Iterable[str]) -> Iterator[str]:
        """Yield the pieces of the best path as they become final. Out-of-vocabulary characters are yielded as is.

        A path can only be extended from a boundary where a partially matched piece may start. When the window exceeds
        the maximum piece length, the paths to those boundaries are backtracked to their convergence point, and
        everything before it is emitted and evicted. The window only grows further while the paths have not converged.
        """
        suffixes_by_prefix = self._endings
        best_path = self._best_path
        window = [(0.0, "")]
        prefix = ""
        capacity = self._longest
        for character in characters:
            prefix += character
            while prefix not in suffixes_by_prefix and prefix:
                prefix = prefix[1:]
            window.append(
                best_path(window, suffixes_by_prefix[prefix] if prefix else [character])
            )
            if len(window) > capacity:
                convergence_point = _find_convergence_point(window, len(prefix))
                yield from _backtrack_pieces(window, convergence_point)
                del window[:convergence_point]
                capacity = max(self._longest, 2 * len(window))
        yield from _backtrack_pieces(window, len(window) - 1)

    def _best_path(self, window: Sequence[Path], candidates: Sequence[str]) -> Path:
        paths = (
            (window[-len(piece)][0] + self._scores.get(piece, self._unknown), piece)
            for piece in candidates
        )
        return max(paths, key=lambda path: path[0])


class MergeLattice(UnigramLattice):
    """Segments text with byte-pair encoding (BPE), where scores are merge priorities and are not additive.

    A path is the BPE tokenization if and only if every pair of adjacent pieces is also the BPE tokenization of its
    own characters (Berglund and van der Merwe, "Formalizing BPE Tokenization", 2023). All other transitions are
    invalid, so exactly one valid path reaches each boundary.
    """

    def __init__(self, scores: Mapping[str, float]):
        super().__init__(scores)
        self._may_follow = lru_cache(maxsize=1 << 18)(self._survive_merging)

    def _best_path(self, window: Sequence[Path], candidates: Sequence[str]) -> Path:
        for piece in candidates:
            if len(piece) == 1 or self._may_follow(window[-len(piece)][1], piece):
                break
        return 0.0, piece

    def _survive_merging(self, prev_piece: str, piece: str) -> bool:
        symbols = list(prev_piece + piece)
        while len(symbols) > 1:
            merge_scores = [
                self._scores.get(left + right, -math.inf)
                for left, right in pairwise(symbols)
            ]
            best_idx = merge_scores.index(max(merge_scores))
            if merge_scores[best_idx] == -math.inf:
                break
            symbols[best_idx : best_idx + 2] = [
                symbols[best_idx] + symbols[best_idx + 1]
            ]
        return symbols[-1] == piece


def _find_convergence_point(window: Sequence[Path], lookback: int) -> int:
    """Return the last boundary shared by the paths to the final ``lookback + 1`` boundaries."""
    frontier = set(range(len(window) - 1 - lookback, len(window)))
    while len(frontier) > 1:
        latest = max(frontier)
        frontier.remove(latest)
        frontier.add(latest - len(window[latest][1]))
    return frontier.pop()


def _backtrack_pieces(window: Sequence[Path], boundary: int) -> list[str]:
    pieces = []
    while boundary:
        pieces.append(window[boundary][1])
        boundary -= len(pieces[-1])
    return pieces[::-1]
