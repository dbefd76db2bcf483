"""Toxicity scores from a string-subsequence kernel machine with Nyström landmarks.

The kernel of two strings counts the sequences of four letters they share, gaps
allowed, each weighted by how little it stretches. An insult therefore stays
similar to itself when characters are inserted or letters set apart. Landmarks
are words of labelled texts; a support vector machine is trained in the space
that their kernel values span. Its decision is linear in the sequences, so it
folds into one weight for each of them and scores a text in a few array passes.

Labels mark whole texts, while an insult is short. A text counts by its most
toxic stretch: training alternates between finding that stretch in each text
and fitting the machine to the stretches found.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from inmoframe.llm.batches import arrow_schema, record_batch, text_column

# Letters told apart, in groups that count as one; white space is a letter of its own, so the beginning
# of a word counts. All else is a gap.
LETTERS = [" \t\n\x0b\f\r", *"abcdefghijklmnopqrstuvwxyz", "éè", "àáâãåêëìíîïòóôõøùúûýÿ", "äöüæœ", "çñß"]
# A sequence stretches over at most this many characters; each one more weighs it less.
SPAN, DECAY = 7, 0.5
# Characters of a stretch of text that is judged as one.
STRETCH = 18
# Stretches that a text's score rests on.
WORST = 3
LANDMARKS = 160
# Texts in the training sample, each learned from as a whole.
SAMPLE_TEXTS = 4000
ROUNDS = 6

_CODES = np.zeros(0x250, np.int32)
for _code, _group in enumerate(LETTERS, 1):
    _CODES[[ord(_form) for _form in _group + _group.upper() if ord(_form) < 0x250]] = _code
_CODES[ord("S")], _CODES[ord("s")] = _CODES[ord("r")] + 1, _CODES[ord("r")] + 1  # "ß" is "SS" in capitals
# Places of the other three letters of a sequence, counted from its first.
_PLACES = list(combinations(range(1, SPAN), 3))
_SEQUENCES = 1 << 20
_WORD = re.compile(r"\w+")
_SCORED = T.StructType().add("doc_id", "long").add("score", "double")


def letter_codes(text: str) -> np.ndarray:
    """The letters of a text as small numbers, 0 for what counts as a gap; a space stands at both ends."""
    points = np.frombuffer(f" {text} ".encode("utf-32-le", "surrogatepass"), "<u4")
    return _CODES[np.where(points < len(_CODES), points, 0)]


def sequence_sums(codes: np.ndarray, weights: np.ndarray, rows: np.ndarray | None = None) -> np.ndarray:
    """For each character, the weighted sum over the letter sequences that begin there.

    ``weights`` has a number for each sequence of four letters, zero where one
    is a gap; or a row for each that ``rows`` gives a number, the first one zero.
    """
    total = np.zeros((len(codes), *weights.shape[1:]), np.float32)
    first, second, third = codes << 15, codes << 10, codes << 5
    for one, two, three in _PLACES:
        count = len(codes) - three
        if count > 0:
            found = first[:count] | second[one : one + count] | third[two : two + count] | codes[three:]
            total[:count] += DECAY ** (three + 1) * weights[found if rows is None else rows[found]]
    return total


def sequence_weights(word: str) -> dict[int, float]:
    """The kernel's features of a short string: the summed weight of each of its sequences, scaled to length one."""
    codes, found = letter_codes(word).tolist(), Counter()
    for places in combinations(range(len(codes)), 4):
        letters = [codes[place] for place in places]
        if places[-1] - places[0] < SPAN and all(letters):
            found[letters[0] << 15 | letters[1] << 10 | letters[2] << 5 | letters[3]] += DECAY ** (places[-1] - places[0] + 1)
    length = sum(weight**2 for weight in found.values()) ** 0.5
    return {sequence: weight / length for sequence, weight in found.items()}


def worst_stretches(codes: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, int]:
    """(sums of the worst stretches, first character of the very worst).

    The text is cut into parts as long as a stretch, and each part gives the
    worst stretch that begins in it. A shorter text repeats its last one.
    """
    sums = np.concatenate([[0.0], np.cumsum(sequence_sums(codes, weights), dtype=np.float64)])
    size = min(STRETCH, len(codes))
    stretches = sums[size:] - sums[:-size]
    parts = np.sort(np.maximum.reduceat(stretches, np.arange(0, len(stretches), STRETCH)))[::-1][:WORST]
    return np.concatenate([parts, np.full(WORST - len(parts), parts[-1])]), int(stretches.argmax())


def choose_landmarks(texts: list[str], toxic: np.ndarray) -> list[str]:
    """Words that toxic texts have more often than others, and as many of the most frequent other words."""
    seen, bad = Counter(), Counter()
    for text, label in zip(texts, toxic):
        words = {word for word in _WORD.findall(text.lower()) if 3 <= len(word) <= STRETCH - 2}
        seen.update(words)
        if label:
            bad.update(words)
    usual = toxic.mean()
    telling = sorted(bad, key=lambda word: (-(bad[word] - usual * seen[word]) / (seen[word] + 5) ** 0.5, word))[: LANDMARKS // 2]
    frequent = sorted(seen.keys() - set(telling), key=lambda word: (-seen[word], word))[: LANDMARKS // 2]
    return telling + frequent


def fit_machine(features: np.ndarray, signs: np.ndarray, cost: np.ndarray) -> np.ndarray:
    """Weights (the bias last) of a linear support vector machine with squared hinge loss, by Newton steps."""
    rows = np.hstack([features, np.ones((len(features), 1))])
    weights = np.zeros(rows.shape[1])
    ridge = np.eye(len(weights))
    ridge[-1, -1] = 1e-6
    for _ in range(30):
        inside = signs * (rows @ weights) < 1
        active, share = rows[inside], cost[inside]
        solved = np.linalg.solve(ridge + (active * share[:, None]).T @ active, active.T @ (share * signs[inside]))
        if np.allclose(solved, weights, atol=1e-6):
            break
        weights = 0.5 * weights + 0.5 * solved if _ > 15 else solved
    return weights


class ToxicityModel:
    """Sequence weights and the logistic curve that turns a text's worst stretches into a probability."""

    def __init__(self, weights: np.ndarray, curve: np.ndarray):
        self.weights, self.curve = weights, curve

    def score(self, text: str) -> float:
        worst, _ = worst_stretches(letter_codes(text), self.weights)
        return float(1 / (1 + np.exp(-np.clip(worst @ self.curve[:-1] + self.curve[-1], -30, 30))))


def train(texts: list[str], labels: list[int]) -> ToxicityModel:
    """Fit the model to whole texts labelled 1 (toxic) or 0. Without both labels every score is the share of 1."""
    toxic = np.array(labels, bool)
    if toxic.all() or not toxic.any():
        share = (toxic.sum() + 0.5) / (len(toxic) + 1)
        return ToxicityModel(np.zeros(_SEQUENCES, np.float32), np.array([0.0] * WORST + [np.log(share / (1 - share))]))
    words = choose_landmarks(texts, toxic)
    features = [sequence_weights(word) for word in words]
    known = sorted(set().union(*features))
    rows = np.zeros(_SEQUENCES, np.int32)
    rows[known] = np.arange(1, len(known) + 1)
    maps = np.zeros((len(known) + 1, len(words)), np.float32)
    for column, of_word in enumerate(features):
        maps[rows[list(of_word)], column] = list(of_word.values())
    # Nyström: kernel values with the landmarks, whitened by the landmarks' own kernel.
    values, vectors = np.linalg.eigh(maps.T @ maps)
    keep = values > 1e-4
    whiten = vectors[:, keep] / np.sqrt(values[keep])
    codes = [letter_codes(text) for text in texts]
    half = len(words) // 2
    weights = (maps[:, :half].sum(axis=1) / half)[rows]
    signs = np.where(toxic, 1.0, -1.0)
    cost = np.where(toxic, 0.5 / toxic.mean(), 0.5 / (1 - toxic.mean())) * 10
    quiet: list[np.ndarray] = []  # stretches of harmless texts that looked worst so far
    for _ in range(ROUNDS):
        found = [worst_stretches(part, weights)[1] for part in codes]
        stretches = np.stack([sequence_sums(part[at : at + STRETCH], maps, rows).sum(axis=0) for part, at in zip(codes, found)]) @ whiten
        quiet.append(stretches[~toxic])
        features = np.vstack([stretches[toxic], *quiet])
        harmless = np.full(len(features) - toxic.sum(), -1.0)
        machine = fit_machine(
            features, np.concatenate([signs[toxic], harmless]), np.concatenate([cost[toxic], np.full(len(harmless), cost[~toxic][0] / len(quiet))])
        )
        weights = (maps @ (whiten @ machine[:-1])).astype(np.float32)[rows]
    reached = np.stack([worst_stretches(part, weights)[0] for part in codes])
    return ToxicityModel(weights, _calibrate(reached, toxic))


def _calibrate(values: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """A logistic curve (the constant last) through the labels, with a little doubt about each."""
    target = np.where(toxic, 0.98, 0.02)
    scale = np.append(np.maximum(values.std(axis=0), 1e-9), 1.0)
    rows = np.hstack([values, np.ones((len(values), 1))]) / scale
    curve = np.zeros(rows.shape[1])
    for _ in range(50):
        chance = 1 / (1 + np.exp(-np.clip(rows @ curve, -30, 30)))
        spread = chance * (1 - chance) + 1e-3
        curve += np.linalg.solve((rows * spread[:, None]).T @ rows + 1e-2 * np.eye(len(curve)), rows.T @ (target - chance) - 1e-2 * curve)
    return curve / scale


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training: a fifth of all, by a checksum of its id."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def train_on(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE_TEXTS) -> ToxicityModel:
    """A model from at most ``sample`` labelled documents outside the held-out fifth.

    The sample is the same in every run: the documents whose hashed ids come
    first. Each is learned from as a whole.
    """
    known = labels.where(F.col("toxic").isNotNull()).where(~held_out(F.col("doc_id"))).select("doc_id", "toxic")
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id", "toxic").limit(sample).withColumnRenamed("doc_id", "labelled")
    rows = docs.select("doc_id", text_column(docs).alias("text")).join(F.broadcast(chosen), F.col("doc_id") == F.col("labelled")).select("doc_id", "text", "toxic").collect()
    rows.sort(key=tuple)
    return train([row.text for row in rows], [row.toxic for row in rows]) if rows else train([""], [0])


def score_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id, held_out, score, predicted`` of every document, from its whole text alone.

    A null text is scored like an empty one. Repeated rows stay.
    """
    model = train_on(docs, labels)
    sent = docs.sparkSession.sparkContext.broadcast((model.weights, model.curve))
    result = arrow_schema(_SCORED)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = ToxicityModel(*sent.value)
        for batch in batches:
            rows = zip(batch.column(0).to_pylist(), batch.column(1).to_pylist())
            yield record_batch([(doc_id, model.score(text)) for doc_id, text in rows], result)

    scored = docs.select("doc_id", text_column(docs).alias("text")).mapInArrow(score, _SCORED)
    return scored.select(
        "doc_id", F.coalesce(held_out(F.col("doc_id")), F.lit(False)).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )
