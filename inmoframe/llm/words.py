"""Texts as arrays of word hashes."""

from __future__ import annotations

import re

import numpy as np
import xxhash

# Words remembered at once; beyond it the memory starts afresh.
REMEMBERED_WORDS = 500_000
_WORD = re.compile(r"\w+")
# Letters of scripts that put no spaces between words: Thai, Lao, Burmese, Khmer, Japanese and Chinese.
_UNSPACED = "\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3005-\u3007\u3040-\u30ff\u31f0-\u31ff\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff\uff66-\uff9f\U00020000-\U0003ffff"
_HAS_UNSPACED = re.compile(f"[{_UNSPACED}]")
_WORD_OR_LETTER = re.compile(rf"(?=\w)[{_UNSPACED}]|[^\W{_UNSPACED}]+")


class WordHashes(dict):
    """Hashes the lower-case words of texts to 64 bits (8 bytes), the same in every process."""

    def __missing__(self, word: str | bytes) -> bytes:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        self[word] = value = xxhash.xxh64_digest(word if isinstance(word, bytes) else word.encode("utf-8", "surrogatepass"))
        return value

    def spaced(self, text: str) -> np.ndarray:
        """Words between white space, punctuation included."""
        return self._joined(text.lower().split())

    def plain(self, text: str) -> np.ndarray:
        """Words between ASCII white space, with only the letters A to Z made lower-case."""
        return self._joined(text.encode("utf-8", "surrogatepass").lower().split())

    def bare(self, text: str) -> np.ndarray:
        """Words without punctuation; in scripts without spaces each letter is a word."""
        pattern = _WORD if text.isascii() or not _HAS_UNSPACED.search(text) else _WORD_OR_LETTER
        return self._joined(pattern.findall(text.lower()))

    def _joined(self, words: list[str] | list[bytes]) -> np.ndarray:
        return np.frombuffer(b"".join(map(self.__getitem__, words)), "<u8")


# Random odd multipliers, one for each place in a word window. Related ones (3, 5, 7...) would give windows
# of a few repeated words the same sum.
_PLACES = np.random.default_rng(64).integers(0, 2**64, 64, np.uint64) | np.uint64(1)


def window_hashes(words: np.ndarray, places: list[int]) -> np.ndarray:
    """One hash for each window of the text, over the words at the given places in it.

    Word hashes are already evenly spread, so a sum with a multiplier for each
    place is as well, most of all in its upper bits.
    """
    count = len(words) - max(places)
    if count <= 0:
        return np.empty(0, np.uint64)
    mixed = words[places[0] : places[0] + count] * _PLACES[places[0]]
    for place in places[1:]:
        mixed += words[place : place + count] * _PLACES[place]
    return mixed
