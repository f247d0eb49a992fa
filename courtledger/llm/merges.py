"""Byte-pair encoding by greedy longest match with backtracking, instead of a merge loop.

A token sequence is the BPE output if and only if every adjacent pair is *compatible*, meaning that
BPE on the pair's bytes alone yields those two tokens (Berglund and van der Merwe, 2023). The
encoder therefore picks the longest token compatible with the previous one and backtracks at a dead
end. No position is entered twice, so encoding is linear in the length of a piece.

Bytes are stored as Latin-1 characters because the automaton operates on strings.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import lru_cache

import ahocorasick

# Number of token-pair compatibility results cached per encoder (about 40 MB).
PAIR_CACHE_SIZE = 1 << 18
_NO_TOKEN = -1


class MergeTable:
    """A ranked vocabulary with each token's final merge and longest proper prefix."""

    def __init__(self, ranks: Mapping[bytes, int]) -> None:
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "A byte-level vocabulary needs a token for each of the 256 bytes."
            )
        self.ranks = {
            token.decode("latin-1"): rank for token, rank in ranks.items() if token
        }
        self.tokens = [""] * (max(ranks.values()) + 1)
        for token, rank in self.ranks.items():
            self.tokens[rank] = token
        self.next_shorter = [
            self._longest_proper_prefix(token) for token in self.tokens
        ]
        self._parts: dict[int, tuple[int, int]] = {}
        for rank, token in enumerate(self.tokens):
            if len(token) > 1:
                self._parts[rank] = self._last_merge(rank)

    def compatible(self, left: int, right: int, limit: float = float("inf")) -> bool:
        """Check that no merge ranked below ``limit`` crosses the boundary between two tokens.

        Undoes the merges that built them in reverse order. At each step, the two tokens at the
        boundary must not merge before the merge just undone. Ties go to the leftmost merge.
        """
        ranks = self.ranks
        tokens = self.tokens
        parts = self._parts
        while ranks.get(tokens[left] + tokens[right], limit) >= limit:
            if left in parts and (left > right or right not in parts):
                limit, left = left, parts[left][1]
            elif right in parts:
                limit, right = right + 1, parts[right][0]
            else:
                return True
        return False

    def _longest_proper_prefix(self, token: str) -> int:
        prefixes = (token[:length] for length in range(len(token) - 1, 0, -1))
        return next(
            (self.ranks[prefix] for prefix in prefixes if prefix in self.ranks),
            _NO_TOKEN,
        )

    def _last_merge(self, rank: int) -> tuple[int, int]:
        token, left = self.tokens[rank], self.next_shorter[rank]
        while left != _NO_TOKEN:
            right = self.ranks.get(token[len(self.tokens[left]) :], rank)
            parts_available = all(
                part < rank or len(self.tokens[part]) == 1 for part in (left, right)
            )
            if parts_available and self.compatible(left, right, rank):
                return left, right
            left = self.next_shorter[left]
        raise ValueError(f"Token {rank} is not the merge of two tokens of lower rank.")


class BacktrackingEncoder:
    """A BPE encoder backed by an Aho-Corasick automaton and a pair compatibility cache."""

    def __init__(self, merges: MergeTable) -> None:
        self._merges = merges
        self._compatible = lru_cache(PAIR_CACHE_SIZE)(merges.compatible)
        self._automaton = ahocorasick.Automaton()
        for token, rank in merges.ranks.items():
            self._automaton.add_word(token, (rank, len(token) - 1))
        self._automaton.make_automaton()

    def encode(self, piece: bytes) -> list[int]:
        """Return the token ids that merging the bytes of ``piece`` in rank order would produce."""
        size = len(piece)
        longest_match = [_NO_TOKEN] * (size + 1)
        for last_index, (token, offset) in self._automaton.iter(
            piece.decode("latin-1")
        ):
            longest_match[last_index - offset] = token

        tokens = self._merges.tokens
        next_shorter = self._merges.next_shorter
        dead_end = bytearray(size + 1)
        token_ids: list[int] = []
        pos, token = 0, longest_match[0]
        while pos < size:
            if token == _NO_TOKEN:
                dead_end[pos] = True
                token = token_ids.pop()
                pos = pos - len(tokens[token])
                token = next_shorter[token]
                continue
            end = pos + len(tokens[token])
            if not dead_end[end] and (
                not token_ids or self._compatible(token_ids[-1], token)
            ):
                token_ids.append(token)
                pos, token = end, longest_match[end]
            else:
                token = next_shorter[token]
        return token_ids
