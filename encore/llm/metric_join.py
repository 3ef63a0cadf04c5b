"""Near-duplicate vectors by an exact metric range join.

Pivots divide the vectors into cells. The angle between vectors is a metric:
by the triangle inequality a vector can only be near members of another cell
if that cell's pivot is at most twice the range farther than its own. Such
vectors are copied into the cell, and every cell is joined on its own, in
blocks of a bounded size. In many dimensions vectors without structure are
near most borders, so the work then grows with the square of their number.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm.components import connected_components
from encore.llm.storage import stored
from encore.sources.tables import read_table

LEAST_COSINE = 0.9
#: Vectors on each side of a block.
BLOCK = 8192
#: Pivots are kept in the memory of driver and workers; more vectors make more blocks for each cell.
MOST_PIVOTS = 256


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy().reshape(len(column), -1)


def _cells(pivots: np.ndarray):
    """A function that copies vectors into the cells where near ones may be; ``own`` marks a vector's cell."""
    reach = 2 * np.arccos(LEAST_COSINE) + 1e-9
    apart = np.linalg.norm(pivots[:, None] - pivots[None], axis=2)
    width = np.sqrt(2 - 2 * LEAST_COSINE) + 1e-9

    def run(batches):
        for batch in batches:
            if not len(batch):
                continue
            cosine = np.clip(_matrix(batch.column("v")) @ pivots.T, -1, 1)
            own = cosine.argmax(1)
            best = cosine[np.arange(len(own)), own][:, None]
            near = np.arccos(cosine) <= np.arccos(best) + reach
            near &= best - cosine <= width * apart[own]  # beyond the border between two cells by the range
            row, cell = np.nonzero(near | (np.arange(len(pivots)) == own[:, None]))
            yield pa.RecordBatch.from_arrays(
                [batch.column("node").take(pa.array(row)), pa.array(cell.astype(np.int32)), pa.array(cell == own[row])],
                names=["node", "cell", "own"])

    return run


def _join_block(block: pa.Table) -> pa.Table:
    """Per vector of a block: how many others it links with, and a label that linked vectors share."""
    own = block.column("own").to_numpy()
    nodes, copies = block.column("node").to_numpy(), block.column("copies").to_numpy()
    vectors = _matrix(block.column("v"))
    left, right = np.flatnonzero(own), np.flatnonzero(~own)
    hits = np.zeros((len(left), len(right)), bool)
    for k in range(0, len(left), 512):
        hits[k: k + 512] = vectors[left[k: k + 512]] @ vectors[right].T >= LEAST_COSINE
    hits &= nodes[left][:, None] != nodes[right][None]
    links = hits @ copies[right] if len(right) else np.zeros(len(left), np.int64)
    a, b, n = [nodes[left]], [nodes[left]], [links]
    waiting, untouched = hits.any(1), hits.any(0)
    for first in np.flatnonzero(waiting):
        if not waiting[first]:
            continue
        rows = np.array([first])
        waiting[first] = False
        while len(rows):
            found = np.flatnonzero(untouched & hits[rows].any(0))
            untouched[found] = False
            rows = np.flatnonzero(waiting & hits[:, found].any(1))
            waiting[rows] = False
            linked = np.concatenate([nodes[right][found], nodes[left][rows]])
            a.append(linked), b.append(np.full(len(linked), nodes[left][first])), n.append(np.zeros(len(linked), np.int64))
    return pa.table({"a": np.concatenate(a), "b": np.concatenate(b), "links": np.concatenate(n).astype(np.int64)})


def linked_vectors(vectors: DataFrame) -> DataFrame:
    """Link all pairs of ``vectors(vec_id, embedding)`` with a cosine of at least 0.9.

    Returns one row per row: ``vec_id``, ``n_links`` (other rows linked
    directly), ``component_id`` (the smallest id reachable) and ``kept``
    (whether that is its own). Vectors that are null, empty, zero or hold a
    null or non-finite component link with nothing; vectors of different
    lengths are not compared. Equal vectors are compared once.
    """
    raw = F.col("embedding").cast("array<double>")
    norm = F.sqrt(F.aggregate("e", F.lit(0.0), lambda s, x: s + x * x))
    rows = (vectors.select("vec_id", raw.alias("e")).withColumn("norm", norm)
            .withColumn("fits", F.coalesce((F.col("norm") > 0) & (F.col("norm") < float("inf")), F.lit(False))))
    node = F.when(F.col("fits"), F.xxhash64("e"))
    rows = rows.withColumn("node", node)
    unit = F.transform("e", lambda x: x / F.col("norm"))
    distinct = (rows.where("fits").select("node", "vec_id", F.size("e").alias("size"), unit.alias("v"))
                .groupBy("node").agg(F.min("vec_id").alias("first_id"), F.count("*").alias("copies"),
                                     F.first("size").alias("size"), F.first("v").alias("v")))
    distinct = stored(distinct, "vectors")
    blocks = None
    for size, count in distinct.groupBy("size").count().collect():  # one entry per length of vectors
        own = distinct.where(F.col("size") == size)
        wanted = min(MOST_PIVOTS, -(-count // BLOCK))
        pivots = np.array([r[0] for r in own.orderBy(F.xxhash64("node"), "node").limit(wanted).select("v").collect()])
        cells = stored(own.select("node", "v").mapInArrow(_cells(pivots), "node long, cell int, own boolean"), "cells")
        sizes = {r["cell"]: (-(-r["owned"] // BLOCK), -(-r["n"] // BLOCK)) for r in cells.groupBy("cell").agg(
            F.sum(F.col("own").cast("int")).alias("owned"), F.count("*").alias("n")).collect()}
        grid = F.create_map(*(F.lit(x) for cell, n in sizes.items() for x in (cell, F.array(*map(F.lit, n)))))[F.col("cell")]
        part = [F.pmod(F.xxhash64("node", F.lit(k)), grid[k]) for k in (0, 1)]
        every = [F.explode(F.sequence(F.lit(0).cast("long"), grid[k].cast("long") - 1)) for k in (0, 1)]
        sides = [cells.where("own").select("node", "cell", F.lit(True).alias("own"), part[0].alias("i"), every[1].alias("j")),
                 cells.select("node", "cell", F.lit(False).alias("own"), every[0].alias("i"), part[1].alias("j"))]
        dealt = sides[0].unionByName(sides[1]).join(own.select("node", "copies", "v"), "node")
        joined = dealt.groupBy("cell", "i", "j").applyInArrow(_join_block, "a long, b long, links long")
        blocks = joined if blocks is None else blocks.unionByName(joined)
    if blocks is None:
        blocks = vectors.sparkSession.createDataFrame([], "a long, b long, links long")
    blocks = stored(blocks, "vector-links")
    group = connected_components(blocks.select("a", "b")).withColumnRenamed("id", "node")
    links = blocks.groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("links"))
    nodes = (distinct.select("node", "first_id", "copies").join(links, "node", "left").join(group, "node", "left")
             .withColumn("component", F.coalesce("component", "node")))
    smallest = nodes.groupBy("component").agg(F.min("first_id").alias("component_id"))
    nodes = nodes.join(smallest, "component").select(
        "node", "component_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    component = F.coalesce("component_id", "vec_id")
    return rows.select("vec_id", "node").join(nodes, "node", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0).cast("long")).alias("n_links"), component.alias("component_id"),
        F.coalesce(F.col("vec_id") == component, F.lit(False)).alias("kept"))


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Links and groups of all vectors of ``embeddings``."""
    return linked_vectors(read_table(spark, folder, "embeddings"))
