"""Token counts by a finite-state transducer compiled from a byte-pair tokenizer file.

The transducer reads a word byte by byte. Its state holds what later bytes can
still change: the bytes that may begin a longer token, with the last token and
the relative count at each place between them. Each transition carries how many
tokens the byte adds (or, when tokens merge, takes away), so the sum along a
word is its token count. States are made when first reached.

A text is cut into chunks of fixed size. A chunk's state map says what it does
to a word that is open at its start: it is the text up to the chunk's first
sure word start, the tokens of the whole words between, and the text that stays
open. Maps of neighbours compose in any grouping, and a prefix scan over them
gives the count up to every chunk.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from inmoframe.llm.batches import arrow_schema, record_batch, remembered, text_column
from inmoframe.llm.tokenizing import BYTE_CHARACTERS, UNUSUAL, WORD_START, WordTokenizer, tokenizer_path

CHUNK_CHARS = 1 << 16
# Transitions and words remembered at once; beyond it they are compiled anew.
REMEMBERED = 700_000

_COUNTED = T.StructType().add("doc_id", "long").add("n_bytes", "long").add("n_tokens", "long")


class CountTransducer:
    """Counts the tokens of one word's bytes with transitions compiled on demand."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            model = json.load(file)["model"]
        byte_of = {chr(character): byte for byte, character in BYTE_CHARACTERS.items()}

        def spelled(token: str) -> bytes:
            return bytes(byte_of.get(character, 0) for character in token)

        pairs = [pair if isinstance(pair, list) else pair.split(" ") for pair in model["merges"]]
        self.ranks = {(spelled(a), spelled(b)): rank for rank, (a, b) in enumerate(pairs)}
        self.tokens = {a + b for a, b in self.ranks} | {bytes([byte]) for byte in range(256)}
        self.beginnings = {token[:size] for token in self.tokens for size in range(1, len(token))} | {b""}
        self.longest = max(map(len, self.tokens))
        self._reset()

    def _reset(self) -> None:
        # A state: (bytes that may begin a token, (last token, count relative to now) at each place in them).
        self.states = [(b"", ((b"", 0),))]
        self.numbers = {self.states[0]: 0}
        self.moves: dict[int, tuple[int, int]] = {}
        self.pairs: dict[tuple[bytes, bytes], bool] = {}

    def merged(self, word: bytes) -> list[bytes]:
        """The word's tokens by merging pairs in rank order."""
        parts = [word[k : k + 1] for k in range(len(word))]
        while len(parts) > 1:
            ranked = [(self.ranks.get(pair, len(self.ranks)), k) for k, pair in enumerate(zip(parts, parts[1:]))]
            rank, k = min(ranked)
            if rank == len(self.ranks):
                break
            parts[k : k + 2] = [parts[k] + parts[k + 1]]
        return parts

    def _follows(self, last: bytes, token: bytes) -> bool:
        """Whether ``token`` stays whole right after ``last``."""
        if (last, token) not in self.pairs:
            self.pairs[last, token] = self.merged(last + token) == ([last, token] if last else [token])
        return self.pairs[last, token]

    def _compile(self, state: int, byte: int) -> tuple[int, int]:
        begun, places = self.states[state]
        read = begun + bytes([byte])
        for start, (last, count) in enumerate(places):
            if read[start:] in self.tokens and self._follows(last, read[start:]):
                break
        else:
            raise ValueError("the tokenizer file has no token for a byte")
        added = count + 1
        places = [(token, before - added) for token, before in places] + [(read[start:], 0)]
        keep = next(k for k in range(len(read) + 1) if read[k:] in self.beginnings)
        target = (read[keep:], tuple(places[keep:]))
        if target not in self.numbers:
            self.numbers[target] = len(self.states)
            self.states.append(target)
        self.moves[state << 8 | byte] = move = (self.numbers[target], added)
        return move

    def count(self, word: bytes) -> int:
        if len(self.moves) > REMEMBERED:
            self._reset()
        state = total = 0
        for byte in word:
            move = self.moves.get(state << 8 | byte) or self._compile(state, byte)
            state = move[0]
            total += move[1]
        return total


class StateMap(NamedTuple):
    """What a stretch of text does to the count, whatever word is open before it.

    ``head`` ends the open word and whatever hangs on it; ``tail`` stays open. A
    stretch without a sure word start is all ``head``, and ``tail`` is None.
    """

    head: str
    tokens: int
    tail: str | None


class TextCounter(dict):
    """Token counts of whole texts; remembers the count of each word it has met."""

    def __init__(self, path: str):
        super().__init__()
        words = WordTokenizer(path)
        self.transducer = CountTransducer(path)
        self.pattern, self.special, self.library = words.pattern, words.special, words.library
        self.bytes_of = {character: byte for byte, character in BYTE_CHARACTERS.items()}

    def __missing__(self, word: str) -> int:
        if len(self) > REMEMBERED:
            self.clear()
        self[word] = count = self.transducer.count(word.encode())
        return count

    def words(self, text: str) -> int:
        """Tokens of a text that begins at a word start and ends at a word end."""
        if not text:
            return 0
        if UNUSUAL.search(text):
            split = self.library.pre_tokenizer.pre_tokenize_str(text)
            return sum(self.transducer.count(word.translate(self.bytes_of).encode("latin-1")) for word, _ in split)
        return sum(map(self.__getitem__, self.pattern.findall(text)))

    def map_of(self, chunk: str) -> StateMap:
        first = WORD_START.search(chunk)
        if not first:
            return StateMap(chunk, 0, None)
        # The last sure word start is looked for in ever longer endings of the chunk.
        size, last = 64, None
        while last is None:
            begin = max(first.start() - 1, len(chunk) - size, 0)
            for last in WORD_START.finditer(chunk, begin):
                pass
            size *= 8
        return StateMap(chunk[: first.start()], self.words(chunk[first.start() : last.start()]), chunk[last.start() :])

    def compose(self, left: StateMap, right: StateMap) -> StateMap:
        """The map of two neighbouring stretches."""
        if left.tail is None:
            return self._headed(left.head, right)
        joined = self._headed(left.tail, right)
        if joined.tail is None:
            return StateMap(left.head, left.tokens, joined.head)
        return StateMap(left.head, left.tokens + self.words(joined.head) + joined.tokens, joined.tail)

    def _headed(self, before: str, right: StateMap) -> StateMap:
        """``right`` with more text before it; a word start may lie on the seam."""
        if right.head and (seam := WORD_START.search((before[-2:] + right.head[:2]), max(0, len(before[-2:]) - 1))):
            cut = len(before) - len(before[-2:]) + seam.start()
            whole = before + right.head
            if right.tail is None:
                return StateMap(whole[:cut], 0, whole[cut:])
            return StateMap(whole[:cut], self.words(whole[cut:]) + right.tokens, right.tail)
        return StateMap(before + right.head, right.tokens, right.tail)

    def scan(self, maps: list[StateMap]) -> list[StateMap]:
        """The composed map of every beginning of the list, in about log2(n) rounds of independent steps."""
        step = 1
        while step < len(maps):
            maps = maps[:step] + [self.compose(maps[k - step], maps[k]) for k in range(step, len(maps))]
            step *= 2
        return maps

    def count(self, text: str) -> int:
        """Tokens of a whole text; a special token's string counts as one, as in the library."""
        for token in self.special:
            if token in text:
                parts = text.split(token)
                return len(parts) - 1 + sum(map(self.count, parts))
        if len(text) <= CHUNK_CHARS:
            return self.words(text)
        maps = [self.map_of(text[at : at + CHUNK_CHARS]) for at in range(0, len(text), CHUNK_CHARS)]
        whole = self.scan(maps)[-1]
        return self.words(whole.head) + whole.tokens + self.words(whole.tail or "")


def count_tokens(docs: DataFrame, tokenizer: str = "byte_bpe_50k.json", tokenizer_dir: str | None = None) -> DataFrame:
    """``doc_id, n_bytes, n_tokens`` of every whole text, by a byte-level byte-pair tokenizer file.

    A null text counts as empty: no bytes, no tokens. Repeated rows stay; other
    columns are ignored.
    """
    result = arrow_schema(_COUNTED)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path = tokenizer_path(tokenizer, tokenizer_dir)
        counter = remembered(("counter", path), lambda: TextCounter(path))
        for batch in batches:
            rows = zip(*[column.to_pylist() for column in batch.columns])
            yield record_batch([(doc_id, size, counter.count(text)) for doc_id, size, text in rows], result)

    text = text_column(docs)
    return docs.select("doc_id", F.octet_length(text).cast("long").alias("n_bytes"), text.alias("text")).mapInArrow(count, _COUNTED)


def token_counts(docs: DataFrame, limit: int = 512, tokenizer_dir: str | None = None) -> DataFrame:
    """Size of every document in bytes and tokens, and whether it exceeds ``limit`` tokens."""
    return count_tokens(docs, tokenizer_dir=tokenizer_dir).withColumn("over_limit", F.col("n_tokens") > limit)
