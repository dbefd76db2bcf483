"""Hard negatives for contrastive training: near vectors with another label.

Every anchor is scored against every vector, in tiles: a task holds one tile of
candidates, and the anchors stream past it in blocks. Scores are exact integer
inner products, multiplied by Strassen's recursion. A tile keeps only the best
few entries for each anchor (a heap), and heaps of different tiles are merged by
keeping the best of both. Positives come first, since their scores set the
window in which negatives are looked for.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from inmoframe.llm.batches import arrow_schema

# Candidates in a tile (about), and anchors multiplied with it at a time.
TILE_ROWS = 4096
BLOCK_ANCHORS = 256
# Matrices with a side this short are multiplied directly.
DIRECT_SIZE = 32
# Larger components could give scores beyond 64 bits.
LARGEST_COMPONENT = 2**26

_POSITIVE = T.StructType().add("anchor_id", "long").add("positive_id", "long").add("positive_score", "long")
_NEGATIVE = (
    T.StructType()
    .add("anchor_id", "long")
    .add("positive_id", "long")
    .add("positive_score", "long")
    .add("negative_id", "long")
    .add("negative_score", "long")
)


def strassen(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The exact product of two integer matrices with seven half-size products instead of eight."""
    height, inner, width = *a.shape, b.shape[1]
    if min(height, inner, width) <= DIRECT_SIZE:
        return a @ b
    # A row and column of zeros make odd sides even.
    a = np.pad(a, ((0, height % 2), (0, inner % 2)))
    b = np.pad(b, ((0, inner % 2), (0, width % 2)))
    (a11, a12), (a21, a22) = (np.hsplit(half, 2) for half in np.vsplit(a, 2))
    (b11, b12), (b21, b22) = (np.hsplit(half, 2) for half in np.vsplit(b, 2))
    m1 = strassen(a11 + a22, b11 + b22)
    m2 = strassen(a21 + a22, b11)
    m3 = strassen(a11, b12 - b22)
    m4 = strassen(a22, b21 - b11)
    m5 = strassen(a11 + a12, b22)
    m6 = strassen(a21 - a11, b11 + b12)
    m7 = strassen(a12 - a22, b21 + b22)
    product = np.block([[m1 + m4 - m5 + m7, m3 + m5], [m2 + m4, m1 - m2 + m3 + m6]])
    return product[:height, :width]


def as_matrix(vectors: pa.ListArray, width: int = 0) -> np.ndarray:
    """Vectors as matrix rows, with zeros after those shorter than the longest (or than ``width``)."""
    lengths = vectors.value_lengths().to_numpy(zero_copy_only=False)
    matrix = np.zeros((len(vectors), max(width, lengths.max(initial=0))), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy(zero_copy_only=False)
    return matrix


def best(scores: np.ndarray, count: int) -> np.ndarray:
    """Places of the ``count`` highest scores, highest first; of equal ones the first places."""
    places = np.arange(len(scores))
    if len(scores) > count:
        places = np.flatnonzero(scores >= np.partition(scores, -count)[-count])
    return places[np.argsort(-scores[places], kind="stable")][:count]


def _merged(heaps: DataFrame, keys: list[str], score: str, name: str, count: int) -> DataFrame:
    """The best ``count`` entries for each key, with their ``rank``; Spark also drops the rest before the shuffle."""
    order = Window.partitionBy(*keys).orderBy(F.col(score).desc(), F.col(name))
    return heaps.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def _against_all(
    anchors: DataFrame, vectors: DataFrame, tiles: int, result: T.StructType, choose: Callable[..., Iterator[tuple]]
) -> DataFrame:
    """Rows that ``choose`` makes of each anchor's scores with each tile of vectors.

    It gets the anchor's row, the scores, and the tile's ids and labels, by ascending id.
    """
    columns = ["tile", "is_anchor", "vec_id", "label", "vector", "positives"]
    candidates = vectors.withColumns(
        {"tile": F.pmod(F.xxhash64("vec_id"), F.lit(tiles)).cast("int"), "is_anchor": F.lit(False), "positives": F.lit(None)}
    )
    spread = anchors.withColumns({"tile": F.explode(F.sequence(F.lit(0), F.lit(tiles - 1))), "is_anchor": F.lit(True)})
    both = spread.select(columns).unionByName(candidates.select(columns)).repartition(tiles, "tile")
    schema = arrow_schema(result)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tile, parts, table = None, [], None
        for batch in batches:
            kinds = batch.column(0).to_numpy() * 2 + batch.column(1).to_numpy(zero_copy_only=False)
            for rows in np.split(np.arange(len(kinds)), np.flatnonzero(np.diff(kinds)) + 1):
                if not len(rows):
                    continue
                part, kind = batch.slice(rows[0], len(rows)), int(kinds[rows[0]])
                if kind // 2 != tile:
                    tile, parts, table = kind // 2, [], None
                if kind % 2 == 0:
                    parts.append(part)
                    continue
                if not parts:
                    continue
                if table is None:
                    table = _Tile(pa.Table.from_batches(parts).combine_chunks())
                for at in range(0, len(part), BLOCK_ANCHORS):
                    found = [row for anchor, scores in table.scores(part.slice(at, BLOCK_ANCHORS)) for row in choose(anchor, scores, table.ids, table.labels)]
                    yield pa.RecordBatch.from_pylist([dict(zip(schema.names, row)) for row in found], schema)

    # Candidates come before the anchors of their tile; the rest of the order settles repeated ids.
    return both.sortWithinPartitions("tile", "is_anchor", "vec_id", "label", "vector").mapInArrow(score, result)


class _Tile:
    """Candidates held by a task, one for each id."""

    def __init__(self, rows: pa.Table):
        ids = rows["vec_id"].to_numpy()
        first = np.flatnonzero(np.diff(ids, prepend=ids[0] - 1))
        self.ids, self.labels = ids[first], rows["label"].to_numpy()[first]
        self.vectors = as_matrix(rows["vector"].combine_chunks())[first]

    def scores(self, anchors: pa.RecordBatch) -> Iterator[tuple[dict, np.ndarray]]:
        matrix = as_matrix(anchors.column("vector"), self.vectors.shape[1])
        width = matrix.shape[1] - self.vectors.shape[1]
        product = strassen(matrix, np.pad(self.vectors, ((0, 0), (0, width))).T)
        return zip(anchors.select(["vec_id", "label", "positives"]).to_pylist(), product)


def mine_hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    positives: int = 5,
    negatives: int = 10,
    window: tuple[int, int] = (30, 90),
    scale: int = 256,
) -> DataFrame:
    """For each anchor and positive, the highest-scoring vectors of other labels within a window.

    ``vectors`` has ``vec_id``, ``label`` and ``embedding``; ``is_anchor`` picks the
    anchors. A score is the inner product of two vectors whose components are
    ``floor(scale * x)``. Higher scores come first, ties by smaller ``vec_id``. An
    anchor's positives are its first ``positives`` other vectors of the same label.
    Negatives score between the two ``window`` percentages of the positive's score.

    Gives ``anchor_id, positive_id, rank, negative_id, positive_score,
    negative_score``, the rank from 1 for each anchor and positive. Rows take no part
    if their id, label or vector is missing, or a component is missing, not finite or
    beyond ``LARGEST_COMPONENT`` after scaling. Shorter vectors end in zeros. Of rows that
    share an id, that with the smallest label and vector counts. Other columns are ignored.
    """
    low, high = window
    scaled = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    whole = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x.cast("double") * scale) < LARGEST_COMPONENT))
    usable = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.coalesce(whole, F.lit(False)))
    rows = usable.select("vec_id", F.col("label").cast("int").alias("label"), scaled.cast("array<int>").alias("vector"), is_anchor.alias("_anchor"))
    tiles = max(1, -(-vectors.count() // TILE_ROWS))
    anchors = rows.where("_anchor").groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("row")).select("vec_id", "row.*")

    def same_label(anchor: dict, scores: np.ndarray, ids: np.ndarray, labels: np.ndarray) -> Iterator[tuple]:
        places = np.flatnonzero((labels == anchor["label"]) & (ids != anchor["vec_id"]))
        for place in places[best(scores[places], positives)]:
            yield anchor["vec_id"], int(ids[place]), int(scores[place])

    def in_window(anchor: dict, scores: np.ndarray, ids: np.ndarray, labels: np.ndarray) -> Iterator[tuple]:
        others = labels != anchor["label"]
        for positive in anchor["positives"]:
            score = positive["positive_score"]
            least, most = -(-low * score // 100), high * score // 100
            places = np.flatnonzero(others & (scores >= least) & (scores <= most))
            for place in places[best(scores[places], negatives)]:
                yield anchor["vec_id"], positive["positive_id"], score, int(ids[place]), int(scores[place])

    nothing = F.lit(None).cast("array<struct<positive_id:long,positive_score:long>>")
    near = _against_all(anchors.withColumn("positives", nothing), rows, tiles, _POSITIVE, same_label)
    near = _merged(near, ["anchor_id"], "positive_score", "positive_id", positives)
    chosen = near.groupBy("anchor_id").agg(F.collect_list(F.struct("positive_id", "positive_score")).alias("positives"))
    anchors = anchors.join(chosen, F.col("vec_id") == F.col("anchor_id")).drop("anchor_id")
    hard = _against_all(anchors, rows, tiles, _NEGATIVE, in_window)
    return _merged(hard, ["anchor_id", "positive_id"], "negative_score", "negative_id", negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"
    )
