"""Token ids of whole texts, exactly as a tokenizer file gives them, at word speed.

Byte-pair tokenizers split a text into words and encode each word by itself.
``WordTokenizer`` therefore splits with the file's own pattern, asks the
tokenizers library for each word it has not met yet, and joins remembered
ids. Texts outside the character ranges for which the split is known to agree
with the library (and texts that contain a special token's string) go to the
library whole.
"""

from __future__ import annotations

import json
import os
import re
import sys
from array import array
from collections.abc import Iterator

import regex
from tokenizers import Tokenizer

from inmoframe.llm.batches import remembered

# The split of byte-level tokenizers that use the library's built-in pattern. Letters come first
# because they are most frequent; no two alternatives before the last three start alike.
BYTE_LEVEL_PATTERN = r" ?[\p{L}]+| ?[\p{N}]+|'s|'t|'re|'ve|'m|'ll|'d| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

# Anything outside Latin letters, general punctuation, currency signs, drawing
# characters and emoji takes the library's path, as do the circled digits U+2776 to U+2793, which
# are numbers, and the four separators U+001C to U+001F, which Python alone counts as white space.
UNUSUAL = re.compile("[^\x00-\x1b\x20-ɏ‐-⁤₠-₿─-❵➔-➿\U0001f300-\U0001faff]")

# Byte-level models spell each byte as one printable character: itself where Latin-1 prints it,
# else the next free one from U+0100 on.
_PRINTED = [*range(33, 127), *range(161, 173), *range(174, 256)]
BYTE_CHARACTERS = {byte: byte for byte in _PRINTED} | {
    byte: 256 + place for place, byte in enumerate(b for b in range(256) if b not in _PRINTED)
}

# Words remembered at once; beyond it the memory starts afresh.
REMEMBERED_WORDS = 1_100_000


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """A tokenizer file in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def usual_pattern(pattern: str) -> re.Pattern:
    """A split pattern with its letter and number classes spelled out for Latin characters.

    Enough for texts without unusual characters, and twice as fast as Unicode properties.
    """
    latin = "".join(map(chr, [*range(0x2B0), *range(0x2C60, 0x2C80)]))  # with their lower-case forms
    for name in (r"\p{L}", r"\p{N}"):
        pattern = pattern.replace(name, re.escape("".join(regex.findall(name, latin))))
    # Nothing follows a run of one class, so it never has to give characters back.
    return re.compile(pattern.replace("]+", "]++"))


def id_bytes(ids: list[int]) -> bytes:
    """Ids as little-endian unsigned 32-bit integers."""
    packed = array("I", ids)
    if sys.byteorder == "big":
        packed.byteswap()
    return packed.tobytes()


class WordTokenizer(dict):
    """Maps words to their ids (32-bit little-endian bytes) and encodes whole texts."""

    def __init__(self, path: str):
        super().__init__()
        with open(path, encoding="utf-8") as file:
            settings = json.load(file)
        self.library = Tokenizer.from_file(path)
        self.special = [token["content"] for token in settings["added_tokens"]]
        self.lower, self.pattern = self._split_rule(settings)

    @staticmethod
    def _split_rule(settings: dict) -> tuple[bool, re.Pattern | None]:
        """(lower-cases first, word pattern); no pattern if the file splits in another way."""
        before, split = settings["normalizer"], settings["pre_tokenizer"] or {}
        if before is None and split.get("type") == "ByteLevel" and split["use_regex"] and not split["add_prefix_space"]:
            return False, usual_pattern(BYTE_LEVEL_PATTERN)
        if before is None or split.get("type") != "Sequence":
            return False, None
        steps = [step["type"] for step in before.get("normalizers", [])]
        first = split["pretokenizers"][0]
        if steps == ["NFC", "Replace", "Lowercase"] and first["type"] == "Split" and first["invert"]:
            return True, usual_pattern(first["pattern"]["Regex"])
        return False, None

    def __missing__(self, word: str) -> bytes:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        spelled = word.encode().decode("latin-1").translate(BYTE_CHARACTERS)
        self[word] = found = id_bytes([token.id for token in self.library.model.tokenize(spelled)])
        return found

    def encode(self, text: str) -> bytes:
        """The ids of a whole text as little-endian unsigned 32-bit integers."""
        return b"".join(map(self._encode_slice, slices(text)))

    def _encode_slice(self, text: str) -> bytes:
        if self.pattern is None or UNUSUAL.search(text) or any(token in text for token in self.special):
            return id_bytes(self.library.encode(text, add_special_tokens=False).ids)
        return b"".join(map(self.__getitem__, self.pattern.findall(text.lower() if self.lower else text)))


SLICE_CHARS = 1_000_000
WORD_START = re.compile(r"(?<=[^\s]) (?=[^\s])")


def slices(text: str, size: int = SLICE_CHARS) -> Iterator[str]:
    """A long text in parts of about ``size`` characters, cut only where a word surely starts.

    That is before a single space between two visible characters, so the parts'
    ids joined are the whole text's ids. Keeps the memory for words of one very
    long text bounded.
    """
    begin = 0
    while len(text) - begin > size and (cut := WORD_START.search(text, begin + size)):
        yield text[begin : cut.start()]
        begin = cut.start()
    yield text[begin:]


def word_tokenizer(name: str, folder: str | None = None) -> WordTokenizer:
    """The tokenizer of a file, with the words this worker has met so far."""
    path = tokenizer_path(name, folder)
    return remembered(("tokenizer", path), lambda: WordTokenizer(path))


def end_of_document(ids: bytes, end_id: int) -> bytes:
    """The ids with the document's end id behind them."""
    return ids + int(end_id).to_bytes(4, "little")
