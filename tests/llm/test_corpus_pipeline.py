"""The whole corpus pipeline on a small invented corpus: what stays, and that its token ids come out."""

from __future__ import annotations

import random

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from inmoframe.llm.tokenizing import tokenizer_path

WORDS = "the of river stone walks quietly under bright morning light and every town keeps its own small market near water".split()


def prose(seed: int, count: int) -> str:
    pick = random.Random(seed)
    return " ".join(pick.choice(WORDS) + str(pick.randrange(90)) * (k % 2) for k in range(count))


def test_token_ids_of_kept_documents_come_out(spark, tmp_path):
    question = prose(77, 30)
    texts = {k: prose(k, 90 + 40 * k) for k in range(1, 12)}
    kept = dict(texts)
    texts |= {20: texts[3], 21: texts[4] + " end", 22: f"{prose(5, 60)} {question} {prose(6, 60)}", 23: "too short", 24: None}
    # A made-up credential.
    texts[30] = f"{prose(30, 80)} secret=ABCDEFGHIJKL {prose(31, 20)}"
    kept[30] = f"{prose(30, 80)} [assign] {prose(31, 20)}"
    spark.createDataFrame(list(texts.items()), "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    benchmark = spark.createDataFrame([(1, question), (2, "river")], "item_id long, text string")
    benchmark.write.parquet(str(tmp_path / "benchmark.parquet"))

    found, sequences = {}, {}
    for row in corpus_pipeline.run(spark, str(tmp_path)).collect():
        found.setdefault(row.doc_id, []).append((row.start, bytes(row.ids)))
        sequences[row.sequence_id] = sequences.get(row.sequence_id, 0) + row.length
    tokenizer = Tokenizer.from_file(tokenizer_path("byte_bpe_50k.json"))
    expected = {k: np.array([*tokenizer.encode(text, add_special_tokens=False).ids, 1], "<u4").tobytes() for k, text in kept.items()}
    assert {k: b"".join(ids for _, ids in sorted(parts)) for k, parts in found.items()} == expected
    assert max(sequences.values()) <= 2048
