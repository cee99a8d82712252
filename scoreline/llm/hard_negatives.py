"""Mine hard negatives: rows of another label that are nearly as close to an anchor as its positives.

Closeness is the inner product of the vectors.  For each anchor the closest rows
of its own label are its positives; for each positive the closest rows of other
labels are returned whose score lies in a window below the positive's.

Vectors are indexed in a tree in the manner of GNAT.  Each node has several split
points, and a row belongs to the nearest of them.  For each split point the node
stores the range of its distances to the rows of every sibling's subtree.  A
window of scores is an annulus around the anchor.  If, from any split point, the
range of a subtree and the annulus can't meet, no row of the subtree is looked
at.  Leaves that are left are searched exactly, so the result is that of a
comparison with all rows.

The split points come from a sample of ``SAMPLE`` rows; all rows are placed, and
the ranges cover all rows.  Large leaves, such as those of equal vectors, are cut
into blocks.  A search starts in the anchor's own leaf: if that has enough rows
in the window, the annulus shrinks before other leaves are chosen.

Rows without an id or label, and vectors that are missing or have a missing or
infinite component, take no part.  Of rows with the same id the least by label
and vector counts.  Shorter vectors are extended by zeros.  Equal scores are
ordered by id.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scoreline.plans.common import materialize

#: Rows from which split points are chosen, split points of a node, rows that a leaf should have.
SAMPLE, SPLITS, LEAF_ROWS = 10_000, 8, 4_096
#: Rows and searches that meet in one group, and scores computed at once.
BLOCK_ROWS, GROUP_SEARCHES, AT_ONCE = 8_192, 16_384, 1 << 20
#: Share of the largest distance by which rounding may falsify others.
_SLACK = 1e-6


def _matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    vectors = vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)


class Tree:
    """Split points of all nodes; the root is node 0, and a child is a node or, if negative, a leaf.

    For distances that order rows as their scores do, every row gets one more
    component that makes all rows equally long; an anchor's is zero.
    """

    def __init__(self, sample: np.ndarray, rows: int, longest: float):
        self.longest, self.leaves = longest, 0
        self.points: list[np.ndarray] = []
        self.children: list[list[int]] = []
        self.near: list[np.ndarray] = []
        self.far: list[np.ndarray] = []
        self.root = self._grow(self.extended(sample), rows / max(1, len(sample)))

    def extended(self, rows: np.ndarray) -> np.ndarray:
        return np.column_stack([rows, np.sqrt(np.maximum(self.longest - (rows**2).sum(axis=1), 0))])

    def distances(self, squares: np.ndarray | float, rows: np.ndarray, points: np.ndarray) -> np.ndarray:
        """From extended rows, whose squared lengths are given, to points."""
        return np.sqrt(np.maximum(np.reshape(squares, (-1, 1)) + self.longest - 2 * rows @ points.T, 0))

    def _grow(self, sample: np.ndarray, weight: float) -> int:
        if len(sample) * weight > LEAF_ROWS and len(sample) > 4 * SPLITS:
            chosen, nearest = [0], self.distances(self.longest, sample, sample[:1])[:, 0]
            while len(chosen) < SPLITS and nearest.max() > _SLACK * np.sqrt(self.longest):
                chosen.append(int(nearest.argmax()))  # the row farthest from those chosen so far
                nearest = np.minimum(nearest, self.distances(self.longest, sample, sample[chosen[-1:]])[:, 0])
            if len(chosen) > 1:
                node, points = len(self.points), sample[chosen]
                self.points.append(points)
                self.children.append([])
                self.near.append(np.full((len(points),) * 2, np.inf))
                self.far.append(np.full((len(points),) * 2, -np.inf))
                own = self.distances(self.longest, sample, points).argmin(axis=1)
                self.children[node] = [self._grow(sample[own == k], weight) for k in range(len(points))]
                return node
        self.leaves += 1
        return -self.leaves

    def place(self, rows: np.ndarray) -> tuple[np.ndarray, list[tuple[int, int, np.ndarray, np.ndarray]]]:
        """The leaf of each row, and for each node and child passed the least and greatest distances to the split points."""
        rows, leaf, ranges = self.extended(rows), np.full(len(rows), self.root), []
        waiting = [(self.root, np.arange(len(rows)))]
        while waiting:
            node, own = waiting.pop()
            leaf[own] = node
            if node >= 0 and len(own):
                found = self.distances(self.longest, rows[own], self.points[node])
                nearest = found.argmin(axis=1)
                for k, child in enumerate(self.children[node]):
                    some = nearest == k
                    if some.any():
                        ranges.append((node, k, found[some].min(axis=0), found[some].max(axis=0)))
                        waiting.append((child, own[some]))
        return leaf, ranges

    def reached(self, anchors: np.ndarray, low: np.ndarray, high: np.ndarray) -> list[list[int]]:
        """For each anchor the leaves that can have rows with a score from ``low`` to ``high``."""
        squares = (anchors**2).sum(axis=1)
        slack = _SLACK * np.sqrt(self.longest + squares)
        outer = np.sqrt(np.maximum(squares + self.longest - 2 * low, 0)) + slack
        inner = np.sqrt(np.maximum(squares + self.longest - 2 * high, 0)) - slack
        anchors = np.column_stack([anchors, np.zeros(len(anchors))])
        leaves, waiting = [[] for _ in anchors], [(self.root, np.arange(len(anchors)))]
        while waiting:
            node, own = waiting.pop()
            if node < 0:
                for k in own.tolist():
                    leaves[k].append(node)
            elif len(own):
                to_points = self.distances(squares[own], anchors[own], self.points[node])[:, :, None]
                least = np.maximum(to_points - self.far[node], self.near[node] - to_points).max(axis=1)
                most = (to_points + self.far[node]).min(axis=1)
                meets = (least <= outer[own, None]) & (most >= inner[own, None])
                waiting += [(child, own[meets[:, k]]) for k, child in enumerate(self.children[node])]
        return leaves


class Index:
    """``rows``: ``id, label, vector, leaf, block``, written once, and the tree that leads to them."""

    def __init__(self, rows: DataFrame):
        spark = rows.sparkSession
        rows = materialize(rows, "vectors")
        square = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
        count, longest, size = rows.agg(F.count("*"), F.max(square), F.max(F.size("vector"))).first()
        padded = F.concat("vector", F.array_repeat(F.lit(0.0), F.lit(size or 0) - F.size("vector")))
        rows = rows.withColumn("vector", padded)
        sample = rows.orderBy(F.xxhash64("id"), "id").limit(SAMPLE).select("vector").toArrow()
        tree = Tree(_matrix(sample["vector"]) if count else np.zeros((0, 0)), count, longest or 0.0)
        grown = spark.sparkContext.broadcast(tree)

        def place(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for vectors in batches:
                yield pa.array(grown.value.place(_matrix(vectors))[0].astype(np.int32))

        def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for node, child, near, far in grown.value.place(_matrix(batch.column("vector")))[1]:
                    yield pa.RecordBatch.from_pydict({"node": [node] * len(near), "child": [child] * len(near),
                                                      "point": range(len(near)), "near": near, "far": far})

        ranges = rows.select("vector").mapInArrow(measure, "node long, child long, point long, near double, far double")
        # As many rows as the tree has split points and siblings.
        for row in ranges.groupBy("node", "child", "point").agg(F.min("near").alias("near"), F.max("far").alias("far")).collect():
            tree.near[row["node"]][row["point"], row["child"]] = row["near"]
            tree.far[row["node"]][row["point"], row["child"]] = row["far"]
        placed = rows.withColumn("leaf", F.arrow_udf(place, "int")("vector"))
        self.blocks = materialize(
            placed.groupBy("leaf").agg(F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias("blocks")), "leaf-blocks")
        block = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
        self.rows = materialize(placed.join(F.broadcast(self.blocks), "leaf").withColumn("block", block).drop("blocks"),
                                "placed-vectors")
        self.tree = spark.sparkContext.broadcast(tree)

    def leaves(self, vector: Column, low: Column, high: Column) -> Column:
        shared = self.tree

        def reach(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
            for vectors, *bounds in batches:
                bounds = [bound.to_numpy(zero_copy_only=False) / 100 for bound in bounds]
                yield pa.array(shared.value.reached(_matrix(vectors), *bounds), pa.list_(pa.int32()))

        return F.arrow_udf(reach, "array<int>")(vector, low, high)


def _search(k: int, same: bool) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Searches of one group against the rows of one block: the first ``k`` of each."""

    def search(rows: pa.Table, searches: pa.Table) -> pa.Table:
        found = []
        if len(rows) and len(searches):
            rows = rows.sort_by("id")
            ids, labels, vectors = rows["id"].to_numpy(), rows["label"].to_numpy(), _matrix(rows["vector"])
            step = max(1, AT_ONCE // len(rows))
            for start in range(0, len(searches), step):
                some = searches.slice(start, step)
                anchor, positive, label, low, high = (
                    some[c].to_numpy()[:, None] for c in ("anchor", "positive", "label", "low", "high"))
                scores = _matrix(some["vector"]) @ vectors.T
                fits = ((labels == label) == same) & (ids != anchor) & (100 * scores >= low) & (100 * scores <= high)
                scores = np.where(fits, scores, -np.inf)
                least = np.partition(scores, -k, axis=1)[:, -k, None] if k < len(rows) else -np.inf
                at, row = np.nonzero(fits & (scores >= least))
                order = np.lexsort((row, -scores[at, row], at))
                at, row = at[order], row[order]
                first = np.arange(len(at)) - np.searchsorted(at, at) < k
                at, row = at[first], row[first]
                found.append(pa.table({"anchor": anchor[at, 0], "positive": positive[at, 0], "id": ids[row],
                                       "score": scores[at, row]}))
        kinds = pa.schema([("anchor", pa.int64()), ("positive", pa.int64()), ("id", pa.int64()), ("score", pa.float64())])
        return pa.concat_tables([kinds.empty_table(), *(table.cast(kinds) for table in found)])

    return search


def closest(index: Index, searches: DataFrame, k: int, same: bool) -> DataFrame:
    """``anchor, positive, id, score, rank``: the first ``k`` rows of the same label, or of others, for each search.

    ``searches``: ``anchor, positive, label, vector, low, high``; 100 times the score lies from ``low`` to ``high``.
    """
    keys = ["anchor", "positive"]
    searches = materialize(searches, "searches")
    groups = max(1, -(-searches.count() // GROUP_SEARCHES))

    def search(sent: DataFrame) -> DataFrame:
        sent = (sent.withColumn("leaf", F.explode("leaves")).join(F.broadcast(index.blocks), "leaf")
                .withColumns({"block": F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)),
                              "group": F.pmod(F.xxhash64(*keys), F.lit(groups))}))
        meeting = ("leaf", "block", "group")
        rows = index.rows.join(materialize(sent.select(*meeting).distinct(), "searched-blocks"), ["leaf", "block"])
        found = rows.select(*meeting, "id", "label", "vector").groupBy(*meeting).cogroup(
            sent.select(*meeting, *keys, "label", "vector", "low", "high").groupBy(*meeting)
        ).applyInArrow(_search(k, same), "anchor long, positive long, id long, score double")
        best = Window.partitionBy(*keys).orderBy(F.desc("score"), "id")
        return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)

    everywhere = F.lit(float("inf"))
    # The leaf where the anchor itself would be has the annulus of its own length at its centre.
    own = F.array_compact(F.array(F.col("leaf")))
    at_home = search(searches.join(index.rows.select(F.col("id").alias("anchor"), "leaf"), "anchor")
                     .withColumn("leaves", own).drop("leaf"))
    enough = at_home.where(F.col("rank") == k).select(*keys, (100 * F.col("score")).alias("reached"))
    narrowed = searches.join(enough, keys, "left").withColumn("low", F.greatest("low", F.coalesce("reached", -everywhere)))
    narrowed = materialize(narrowed.drop("reached"), "narrowed-searches")
    return materialize(search(narrowed.withColumn("leaves", index.leaves(*map(F.col, ("vector", "low", "high"))))), "closest")


def hard_negatives(rows: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10, least: int = 30,
                   most: int = 90, scale: int = 256, id: str = "vec_id", label: str = "label",
                   vector: str = "embedding") -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    Components are multiplied by ``scale`` and rounded down, so scores are whole numbers.  A negative's score is from
    ``least`` to ``most`` per cent of the positive's.  ``is_anchor`` is a condition on the columns of ``rows``.
    """
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    whole = F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("double"))
    valid = rows.where(F.col(id).isNotNull() & F.col(label).isNotNull() & F.forall(vector, finite))
    single = valid.select(F.col(id).alias("id"), F.struct(
        F.col(label).alias("label"), whole.alias("vector"), F.coalesce(is_anchor, F.lit(False)).alias("anchor")).alias("row"))
    index = Index(single.groupBy("id").agg(F.min("row").alias("row")).select("id", "row.*"))
    anchors = index.rows.where("anchor").select(F.col("id").alias("anchor"), "label", "vector")
    infinite = float("inf")
    near = closest(index, anchors.select("anchor", F.col("anchor").alias("positive"), "label", "vector",
                                         F.lit(-infinite).alias("low"), F.lit(infinite).alias("high")), positives, True)
    near = near.select("anchor", F.col("id").alias("positive"), F.col("score").alias("positive_score"))
    windows = near.join(anchors, "anchor").withColumns(
        {"low": least * F.col("positive_score"), "high": most * F.col("positive_score")}).where("low <= high")
    found = closest(index, windows.drop("positive_score"), negatives, False)
    return found.join(near, ["anchor", "positive"]).select(
        F.col("anchor").alias("anchor_id"), F.col("positive").alias("positive_id"), "rank", F.col("id").alias("negative_id"),
        F.col("positive_score").cast("long").alias("positive_score"), F.col("score").cast("long").alias("negative_score"))
