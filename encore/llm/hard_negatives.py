"""Hard negatives for training embeddings, found exactly with an inverted multi-index.

Vectors are cut in half. A codebook for each half gives every vector a cell, a
pair of codewords, and cells lie on shelves of a bounded size. The scores a
cell can hold are bounded by those of its codewords and by how far its vectors
lie from them. An anchor asks only shelves that can answer, takes their cells in
falling order of the bound, and stops once no other cell can change its answer.
Bounds exclude little where vectors have no structure; then anchors meet all
vectors, and the work grows with the product of both numbers.
"""

from __future__ import annotations

from collections.abc import Iterator
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from encore.llm.storage import stored
from encore.sources.tables import read_table

#: Positives of an anchor, and negatives for each of them.
POSITIVES = NEGATIVES = 5
#: A negative scores at least so many hundredths of the positive, and no more than it.
LEAST_PERCENT = 80

#: Vectors the codebooks are fitted on. All vectors are indexed; the sample decides only on the shape of the cells.
SAMPLE = 16_384
#: Codewords of each half; fewer where cells would hold less than ``CELL`` vectors on average.
MOST_WORDS = 64
CELL = 256
#: Vectors on a shelf, and anchors that one task answers from it.
SHELF = 32_768
ANCHORS = 4096
#: Vectors scored before the best are chosen anew.
SCORED = 4096

ANSWERS = "anchor_id long, high long, id long, score long"


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy().reshape(len(column), -1)


def codebook(vectors: np.ndarray, size: int) -> np.ndarray:
    """``size`` codewords near the vectors, by k-means."""
    words = vectors[np.random.default_rng(7).permutation(len(vectors))[:size]].astype(float)
    for _ in range(10):
        own = _nearest(vectors, words)
        counts = np.bincount(own, minlength=len(words))
        sums = np.zeros_like(words)
        np.add.at(sums, own, vectors)
        words[counts > 0] = sums[counts > 0] / counts[counts > 0, None]
    return words


def _nearest(vectors: np.ndarray, words: np.ndarray) -> np.ndarray:
    return ((words ** 2).sum(1) - 2 * vectors @ words.T).argmin(1)


def _halves(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return matrix[:, :matrix.shape[1] // 2], matrix[:, matrix.shape[1] // 2:]


def _with_cells(batches: Iterator[pa.RecordBatch], books: tuple) -> Iterator[pa.RecordBatch]:
    """The cell of every vector and its distance from both codewords."""
    for batch in batches:
        if not len(batch):
            continue
        words, away = [], []
        for half, book in zip(_halves(_matrix(batch.column("v")).astype(float)), books):
            own = _nearest(half, book)
            words.append(own)
            away.append(np.linalg.norm(half - book[own], axis=1))
        yield pa.RecordBatch.from_arrays(
            [*batch.columns, pa.array(words[0] * MOST_WORDS + words[1]), pa.array(away[0]), pa.array(away[1])],
            names=[*batch.schema.names, "cell", "away_1", "away_2"])


def _routed(batches: Iterator[pa.RecordBatch], books: tuple, cells: dict) -> Iterator[pa.RecordBatch]:
    """The shelves that can hold a score between ``low`` and ``top``, or those of the anchor's own cell."""
    word = np.divmod(cells["cell"], MOST_WORDS)
    for batch in batches:
        if not len(batch):
            continue
        middle = reach = 0
        for half, book, w, away in zip(_halves(_matrix(batch.column("v")).astype(float)), books, word, (cells["away_1"], cells["away_2"])):
            middle = middle + (half @ book.T)[:, w]
            reach = reach + np.linalg.norm(half, axis=1)[:, None] * away
        reach = reach * (1 + 1e-9) + 1e-6 * np.abs(middle) + 1
        low, top = (batch.column(c).to_numpy(zero_copy_only=False)[:, None] for c in ("low", "top"))
        fits = (middle + reach >= low) & (middle - reach <= top)
        home = batch.column("home").to_numpy(zero_copy_only=False)[:, None]
        own = batch.column("cell").to_numpy()[:, None] == cells["cell"]
        fits = np.where(home, own, fits)
        shelves = [np.unique(np.concatenate([np.arange(a, a + n) for a, n in zip(cells["shelf"][f], cells["pieces"][f])] or [[]])) for f in fits]
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(shelves, pa.list_(pa.int64()))], names=[*batch.schema.names, "shelves"])


class _Shelf:
    """The vectors of a shelf by cell."""

    def __init__(self, rows: pa.Table, books: tuple) -> None:
        rows = rows.sort_by("cell")
        self.ids, self.labels = rows["id"].to_numpy(), rows["label"].to_numpy()
        self.vectors = _matrix(rows["v"])
        self.largest = int(np.abs(self.vectors).max(initial=0))
        self.vectors = self.vectors.astype(float)
        cell, starts = np.unique(rows["cell"].to_numpy(), return_index=True)
        self.slices = dict(zip(cell.tolist(), zip(starts.tolist(), [*starts[1:].tolist(), len(rows)])))
        self.halves = []
        for word, book, away in zip(np.divmod(rows["cell"].to_numpy(), MOST_WORDS), books, ("away_1", "away_2")):
            used, place = np.unique(word, return_inverse=True)
            radius = np.zeros(len(used))
            np.maximum.at(radius, place, rows[away].to_numpy())
            self.halves.append((used, book[used], radius))

    def cells(self, anchor: np.ndarray) -> Iterator[tuple[float, float, int, int]]:
        """Highest and lowest possible score, start and end of each cell, by falling highest score."""
        sides = []
        for (used, book, radius), half in zip(self.halves, (anchor[:len(anchor) // 2], anchor[len(anchor) // 2:])):
            middle, reach = book @ half, np.linalg.norm(half) * radius * (1 + 1e-9)
            reach = reach + 1e-6 * np.abs(middle) + 1
            order = np.argsort(-(middle + reach))
            sides.append(((middle + reach)[order].tolist(), (middle - reach)[order].tolist(), used[order].tolist()))
        (high_1, low_1, word_1), (high_2, low_2, word_2) = sides
        waiting = [(-high_1[0] - high_2[0], 0, 0)]
        while waiting:
            highest, a, b = heappop(waiting)
            if b + 1 < len(high_2):
                heappush(waiting, (-high_1[a] - high_2[b + 1], a, b + 1))
            if not b and a + 1 < len(high_1):
                heappush(waiting, (-high_1[a + 1] - high_2[0], a + 1, 0))
            if (cell := word_1[a] * MOST_WORDS + word_2[b]) in self.slices:
                yield -highest, low_1[a] + low_2[b], *self.slices[cell]

    def scores(self, anchor: np.ndarray, a: int, b: int) -> np.ndarray:
        if self.largest * int(np.abs(anchor).max(initial=0)) * len(anchor) < 1 << 53:
            return (self.vectors[a:b] @ anchor).astype(np.int64)  # exact: no sum leaves the whole numbers of a double
        return np.array([sum(int(x) * int(y) for x, y in zip(v, anchor)) for v in self.vectors[a:b]], np.int64)

    def best(self, anchor_id: int, anchor: np.ndarray, label: int, same: bool, windows: list[tuple[int, int]], k: int) -> list[tuple]:
        """The ``k`` best vectors of each window of scores, among those of the anchor's label or of all others."""
        found = [(np.zeros(0, np.int64), np.zeros(0, np.int64)) for _ in windows]
        enough = min(low for low, _ in windows)
        top = max(high for _, high in windows)
        rows, scores, size = [], [], 0

        def choose() -> float:
            at, score = np.concatenate(rows), np.concatenate(scores)
            fits = ((self.labels[at] == label) == same) & (self.ids[at] != anchor_id)
            at, score, enough = at[fits], score[fits], []
            for w, (low, high) in enumerate(windows):
                inside = (score <= high) & (score >= low)
                ids, values = np.concatenate([found[w][0], self.ids[at[inside]]]), np.concatenate([found[w][1], score[inside]])
                first = np.lexsort((ids, -values))[:k]
                found[w] = ids[first], values[first]
                enough.append(max(low, int(values[first[-1]])) if len(first) == k else low)
            return min(enough)

        for highest, lowest, a, b in self.cells(anchor):
            if highest < enough:
                break
            if lowest > top:
                continue
            rows.append(np.arange(a, b))
            scores.append(self.scores(anchor, a, b))
            size += b - a
            if size >= SCORED:
                enough = choose()
                rows, scores, size = [], [], 0
        if size:
            choose()
        return [(anchor_id, high, i, s) for (_, high), (ids, values) in zip(windows, found) for i, s in zip(ids.tolist(), values.tolist())]


def _answered(shelf: pa.Table, asked: pa.Table, books: tuple, same: bool, k: int) -> pa.Table:
    names = ["anchor_id", "high", "id", "score"]
    out = []
    if len(shelf) and len(asked):
        held = _Shelf(shelf, books)
        for i, v, label, windows in zip(asked["id"].to_pylist(), _matrix(asked["v"]).astype(float), asked["label"].to_pylist(), asked["windows"].to_pylist()):
            out += held.best(i, v, label, same, [(w["low"], w["high"]) for w in windows], k)
    return pa.table([pa.array(c, pa.int64()) for c in (zip(*out) if out else [[]] * 4)], names=names)


class _Index:
    """An inverted multi-index of ``rows(id, label, v)``, all vectors of one length."""

    def __init__(self, rows: DataFrame, count: int) -> None:
        sample = _matrix(rows.orderBy(F.xxhash64("id")).limit(SAMPLE).select("v").toArrow()["v"])
        size = int(np.clip((count / CELL) ** 0.5, 1, MOST_WORDS))
        self.books = books = tuple(codebook(half, size) for half in _halves(sample))
        placed = stored(rows.mapInArrow(lambda b: _with_cells(b, books), "id long, label long, v array<long>, cell long, away_1 double, away_2 double"), "cells")
        # at most one row for each pair of codewords
        cells = placed.groupBy("cell").agg(F.count("*").alias("n"), F.max("away_1").alias("away_1"), F.max("away_2").alias("away_2")).orderBy("cell").toArrow()
        self.cells = {c: cells[c].to_numpy() for c in cells.column_names}
        shelf, room, shelves, pieces = -1, 0, [], []
        for n in self.cells["n"].tolist():
            if n > room:
                shelf, room = shelf + max(1, pieces[-1] if pieces else 1), SHELF
            shelves.append(shelf)
            pieces.append(-(-n // SHELF))
            room = room - n if n <= SHELF else 0
        self.cells |= {"shelf": np.array(shelves), "pieces": np.array(pieces)}
        places = rows.sparkSession.createDataFrame(pa.table({c: self.cells[c] for c in ("cell", "shelf", "pieces")}))
        self.rows = placed.join(F.broadcast(places), "cell").withColumn("shelf", F.col("shelf") + F.pmod(F.xxhash64("id"), "pieces")).drop("pieces")

    def ask(self, anchors: DataFrame, same: bool, k: int) -> DataFrame:
        """The best answers of every shelf that can have one.

        ``anchors(id, label, v, cell, windows, low, top, home)`` give windows of scores and the range they span;
        ``home`` asks the shelves of the anchor's own cell only.
        """
        books, cells = self.books, self.cells
        types = ", ".join(f"{n} {t}" for n, t in anchors.dtypes)
        routed = stored(anchors.mapInArrow(lambda b: _routed(b, books, cells), f"{types}, shelves array<long>")
                        .select("id", "label", "v", "windows", F.explode("shelves").alias("shelf")), "questions")
        tasks = routed.groupBy("shelf").agg(F.ceil(F.count("*") / ANCHORS).alias("tasks"))  # one row for each shelf
        asked = routed.join(F.broadcast(tasks), "shelf").withColumn("task", F.pmod(F.xxhash64("id"), "tasks")).drop("tasks")
        shelves = (self.rows.join(F.broadcast(tasks), "shelf")
                   .withColumn("task", F.explode(F.sequence(F.lit(0).cast("long"), F.col("tasks") - 1))).drop("tasks"))
        return shelves.groupBy("shelf", "task").cogroup(asked.groupBy("shelf", "task")).applyInArrow(
            lambda s, a: _answered(s, a, books, same, k), ANSWERS)


def _best(answers: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("anchor_id", "high").orderBy(F.desc("score"), "id")
    return answers.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def hard_negatives(vectors: DataFrame, anchors: DataFrame, n_positives: int = POSITIVES, n_negatives: int = NEGATIVES) -> DataFrame:
    """Find close rows of other labels for the best positives of each anchor.

    ``vectors(id, label, v)`` holds labels and vectors of whole numbers;
    ``anchors(id)`` names rows of it. A row's score is its inner product with
    the anchor. The positives of an anchor are its best other rows of the same
    label. For each, the best rows of other labels follow whose score is at
    most the positive's and at least 80 % of it. Returns ``anchor_id``,
    ``positive_id``, ``rank``, ``negative_id``, ``positive_score`` and
    ``negative_score``.

    The smaller id wins a tie. Rows with a null id, label, vector or component
    take no part. Of rows with one id, the first by label and vector counts.
    Vectors of different lengths are not compared.
    """
    whole = F.col("id").isNotNull() & F.col("label").isNotNull() & F.col("v").isNotNull() & ~F.exists("v", lambda x: x.isNull())
    rows = (vectors.select(F.col("id").cast("long"), F.col("label").cast("long"), F.col("v").cast("array<long>")).where(whole)
            .groupBy("id").agg(F.min(F.struct("label", "v")).alias("row")).select("id", "row.*"))
    rows = stored(rows.withColumn("size", F.size("v")), "vectors")
    lowest, highest = -(1 << 62), 1 << 62
    everything = F.array(F.struct(F.lit(lowest).alias("low"), F.lit(highest).alias("high")))
    out = None
    for size, count in sorted(map(tuple, rows.groupBy("size").count().collect())):  # one entry per length of vectors
        if not size:
            continue
        index = _Index(rows.where(F.col("size") == size).select("id", "label", "v"), count)
        asking = (index.rows.select("id", "label", "v", "cell").join(anchors.select("id").distinct(), "id")
                  .withColumn("windows", everything).withColumn("top", F.lit(highest)))
        near = stored(index.ask(asking.withColumn("low", F.lit(lowest)).withColumn("home", F.lit(True)), True, n_positives), "near-positives")
        # with enough positives at home, others must be as good
        known = _best(near, n_positives).groupBy(F.col("anchor_id").alias("id")).agg(F.count("*").alias("n"), F.min("score").alias("low"))
        low = F.when(F.col("n") >= n_positives, F.col("low")).otherwise(lowest)
        asking = asking.join(known, "id", "left").withColumn("low", low).drop("n").withColumn("home", F.lit(False))
        positives = stored(_best(index.ask(asking, True, n_positives), n_positives).select("anchor_id", "id", "score"), "positives")
        least = F.expr(f"score div 100 * {LEAST_PERCENT} + (score % 100 * {LEAST_PERCENT} + 99) div 100")
        windows = (positives.where("score >= 0").select(F.col("anchor_id").alias("id"), least.alias("low"), F.col("score").alias("high")).distinct()
                   .groupBy("id").agg(F.collect_list(F.struct("low", "high")).alias("windows"), F.min("low").alias("low"), F.max("high").alias("top")))
        asking = asking.select("id", "label", "v", "cell", "home").join(windows, "id")
        negatives = _best(index.ask(asking, False, n_negatives), n_negatives)
        pairs = positives.select("anchor_id", F.col("id").alias("positive_id"), F.col("score").alias("high")).join(negatives, ["anchor_id", "high"])
        pairs = pairs.select("anchor_id", "positive_id", F.col("rank").cast("int").alias("rank"), F.col("id").alias("negative_id"),
                             F.col("high").alias("positive_score"), F.col("score").alias("negative_score"))
        out = pairs if out is None else out.unionByName(pairs)
    if out is None:
        return vectors.sparkSession.createDataFrame(
            [], "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long")
    return out


def hard_negatives_of_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Hard negatives for every hundredth row of ``embeddings``.

    Every seventh row takes the next label, so that close rows of other labels
    exist. Components are counted in steps of 1/256. Rows with a component
    that is not finite take no part.
    """
    rows = read_table(spark, folder, "embeddings").select("vec_id", "label", F.col("embedding").cast("array<double>").alias("e"))
    finite = F.forall("e", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    vectors = rows.where(finite).select(F.col("vec_id").alias("id"), label.alias("label"), F.transform("e", lambda x: F.floor(x * 256)).alias("v"))
    return hard_negatives(vectors, vectors.where("id % 100 = 0"))
