"""Sorted word lists as minimal acyclic transducers.

Words share their beginnings and their endings, so a list takes a small part of
its own size. Along a word's path the transducer adds up how many listed words
come before it, which gives the word's place in the list (its ordinal).
"""

from __future__ import annotations

import pickle
from collections.abc import Iterable

import numpy as np

# Words followed at a time.
WORDS_TOGETHER = 500_000
_LETTERS = set(range(0x41, 0x5B)) | set(range(0x61, 0x7B)) | set(range(0x80, 0x100))
# Bytes of words as they are, with A to Z in lower case; a space for all others.
PLAIN = bytes(byte if byte in _LETTERS else 0x20 for byte in range(256)).lower()


def plain_text(text: str) -> bytes:
    """The text's words (runs of A to Z, in lower case, and of characters beyond ASCII) with spaces between them."""
    return text.encode("utf-8", "replace").translate(PLAIN)


class Transducer:
    """Gives the ordinals of words; ``first`` is that of its first word."""

    def __init__(self, words: Iterable[bytes], first: int = 0):
        """Build from distinct words in ascending order, keeping only the last word's path open."""
        self.first = first
        self._known: dict[tuple, int] = {}
        self._accepted: list[int] = []
        self._edges: list[tuple[int, int, int]] = []
        self._final: list[bool] = []
        # Open states from the root along the last word: whether a word ends there, and (byte, state) edges.
        path: list[list] = [[False, []]]
        last = b""
        for word in words:
            shared = next((k for k, (a, b) in enumerate(zip(last, word)) if a != b), min(len(last), len(word)))
            self._close(path, last, shared)
            path.extend([False, []] for _ in word[shared:])
            path[-1][0] = True
            last = word
        self._close(path, last, 0)
        self.root = self._state(path[0])
        key, target, skipped = zip(*self._edges) if self._edges else ((), (), ())
        self.key, self.target, self.skipped = np.array(key, np.int64), np.array(target, np.int32), np.array(skipped, np.int64)
        self.final = np.array(self._final, bool)
        self.size = self._accepted[self.root]
        del self._known, self._accepted, self._edges, self._final

    def _close(self, path: list[list], word: bytes, depth: int) -> None:
        while len(path) > depth + 1:
            state = self._state(path.pop())
            path[-1][1].append((word[len(path) - 1], state))

    def _state(self, open_state: list) -> int:
        """The number of a finished state; equal states are one."""
        final, edges = open_state
        known = (final, *edges)
        if (number := self._known.get(known)) is None:
            number = self._known[known] = len(self._final)
            before = int(final)
            for byte, target in edges:
                self._edges.append((number * 256 + byte, target, before))
                before += self._accepted[target]
            self._final.append(final)
            self._accepted.append(before)
        return number

    def packed(self) -> bytes:
        """The transducer as bytes, for ``unpacked`` in another process."""
        return pickle.dumps(vars(self))

    @classmethod
    def unpacked(cls, packed: bytes) -> Transducer:
        built = cls.__new__(cls)
        vars(built).update(pickle.loads(packed))
        return built

    def ordinals(self, text: bytes) -> np.ndarray:
        """The ordinals of all listed words in a plain text, in text order; other words are left out."""
        letters = np.frombuffer(text, np.uint8)
        edges = np.flatnonzero(np.diff(letters != 0x20, prepend=False, append=False))
        starts, ends = edges[::2], edges[1::2]
        found = [self._follow(letters, starts[at : at + WORDS_TOGETHER], ends[at : at + WORDS_TOGETHER]) for at in range(0, len(starts), WORDS_TOGETHER)]
        return np.concatenate(found) if found else np.empty(0, np.int64)

    def _follow(self, letters: np.ndarray, at: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Take one letter of every word at a time until each has ended or left the transducer."""
        result = np.full(len(at), -1, np.int64)
        words, state, ordinal = np.arange(len(at)), np.full(len(at), self.root), np.full(len(at), self.first)
        while len(words) and len(self.key):
            key = state * 256 + letters[at]
            edge = np.minimum(np.searchsorted(self.key, key), len(self.key) - 1)
            on = self.key[edge] == key
            edge, words, at, ends = edge[on], words[on], at[on] + 1, ends[on]
            state, ordinal = self.target[edge].astype(np.int64), ordinal[on] + self.skipped[edge]
            over = at == ends
            listed = over & self.final[state]
            result[words[listed]] = ordinal[listed]
            words, at, ends, state, ordinal = (values[~over] for values in (words, at, ends, state, ordinal))
        return result[result >= 0]
