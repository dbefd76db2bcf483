"""The comparison of sources against plain counting. All texts are made up."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

from inmoframe.llm import source_divergence
from inmoframe.llm.transducer import Transducer, plain_text

SCHEMA = "text string, lang string, source string, term string, ordinal int, total string"
TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
ASCII_LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def expected(rows: list[tuple], least_docs: int, most_terms: int) -> set[tuple]:
    docs, counts = defaultdict(Counter), defaultdict(lambda: defaultdict(Counter))
    for text, lang, source in rows:
        words = [word.translate(ASCII_LOWER) for word in TERM.findall(text or "")]
        docs[lang or ""].update(set(words))
        counts[lang or ""][source or ""].update(words)
    result = set()
    for lang, by_source in counts.items():
        terms = [term for term, n in docs[lang].items() if n >= least_docs]

        def shares(count: Counter) -> dict:
            total = sum(count[term] for term in terms)
            return {term: 1 + 10**9 * (count[term] + 5) // (total + 5 * len(terms)) for term in terms}

        share, whole = {source: shares(count) for source, count in by_source.items()}, shares(sum(by_source.values(), Counter()))
        for source, own in share.items():
            far = [(sum(abs(own[term] - other[term]) for term in terms), name) for name, other in share.items() if name != source]
            above = [(own[term] - whole[term], term) for term in terms if by_source[source][term] and own[term] > whole[term]]
            for part, items in (("pair", far), ("term", above)):
                items.sort(key=lambda item: (-item[0], item[1].encode()))
                kept = items if part == "pair" else items[:most_terms]
                result |= {(lang, source, part, item, value, rank) for rank, (value, item) in enumerate(kept, 1)}
    return result


def test_divergence_equals_plain_counting(spark, monkeypatch):
    # Small bounds: several transducers for each language, several passes, slices and blocks of sources.
    for name, value in {"TRANSDUCER_TERMS": 7, "BROADCAST_BYTES": 3000, "SLICE_TERMS": 5, "BLOCK_SOURCES": 3}.items():
        monkeypatch.setattr(source_divergence, name, value)
    pick = random.Random(3)
    words = "stone stones river rivers Rivers été ÉTÉ naïve 日本 日本語 a b ab abc x😀y mid-word don't 12three four4five ﬁn".split()
    rows = [
        (" ".join(pick.choice(words) for _ in range(pick.randrange(30))), pick.choice(["en", "fr", None]), f"s{pick.randrange(8)}")
        for _ in range(250)
    ]
    rows += [(None, "en", "silent"), ("stone", "en", None), ("", "de", "only"), ("rare", "it", "a"), ("rarer", "it", "b"), ("ab " * 20_000, "fr", "s1")]
    rows += rows[:5]
    table = spark.createDataFrame([(*row, "x", 1, "y") for row in rows], SCHEMA).repartition(3)
    found = [tuple(row) for row in source_divergence.audit_sources(table, least_docs=10, most_terms=6).collect()]
    assert len(found) == len(set(found))
    assert set(found) == expected(rows, least_docs=10, most_terms=6)
    assert source_divergence.audit_sources(spark.createDataFrame([], SCHEMA)).count() == 0


def test_transducer_numbers_words_in_order_and_shares_endings():
    pick = random.Random(4)
    words = sorted({"".join(pick.choice("abé") for _ in range(pick.randrange(1, 7))).encode() for _ in range(400)})
    built = Transducer.unpacked(Transducer(words, first=10).packed())
    assert built.ordinals(b" ".join(words)).tolist() == list(range(10, 10 + len(words)))
    assert built.ordinals(plain_text("zzz Ab, aaaaaaaaaaaaaaaa")).tolist() == ([10 + words.index(b"ab")] if b"ab" in words else [])
    assert len(Transducer([word + end for word in (b"a", b"b", b"c") for end in (b"ing", b"s")]).final) == 5
    assert Transducer([]).ordinals(b"word").tolist() == []
