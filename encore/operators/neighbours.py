"""Listeners with the most similar taste, and the communities they form."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from encore.session import checkpoint_root

# Tastes in a block. A task compares two blocks, so its memory is bounded by the square of this.
BLOCK = 2048


def _numbered(fans: DataFrame) -> DataFrame:
    """``fans`` with a number for each artist, stored so that the numbers stay."""
    artists = fans.select("artist_id").distinct().withColumn("artist", F.monotonically_increasing_id()).checkpoint()
    return fans.join(artists, on="artist_id").select("listener_id", "artist")


def _holders(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The artists of a block, where each one's holders begin among the rows, those rows, and the size of each set."""
    column = table["artists"].combine_chunks()
    sizes = np.diff(column.offsets.to_numpy())
    artists = column.flatten().to_numpy()
    order = np.argsort(artists, kind="stable")
    known, begins = np.unique(artists[order], return_index=True)
    return known, np.append(begins, len(order)), np.repeat(np.arange(len(sizes)), sizes)[order], sizes


def _best_of_blocks(k: int, same: bool, left: pa.Table, right: pa.Table) -> pa.Table:
    """For each taste of two blocks its ``k`` best partners in the other block, or in the ``same`` one."""
    known, begins, rows, sizes = _holders(left)
    others, other_begins, other_rows, other_sizes = _holders(right)
    shared = np.zeros((len(left), len(right)), np.int32)
    _, here, there = np.intersect1d(known, others, assume_unique=True, return_indices=True)
    for i, j in zip(here.tolist(), there.tolist()):
        shared[np.ix_(rows[begins[i]:begins[i + 1]], other_rows[other_begins[j]:other_begins[j + 1]])] += 1
    if same:
        np.fill_diagonal(shared, 0)
    ids, other_ids = left["taste"].to_numpy(), right["taste"].to_numpy()
    found = []
    for counts, a, b, n, m in ((shared, ids, other_ids, sizes, other_sizes), (shared.T, other_ids, ids, other_sizes, sizes))[:2 - same]:
        for row, taste, size in zip(counts, a, n):
            near = row / (size + m - row)
            at = np.flatnonzero((row > 0) & (near >= np.partition(near, -k)[-k] if len(near) > k else row > 0))
            at = at[np.lexsort((b[at], -row[at], -near[at]))[:k]]
            found.append((np.full(len(at), taste), b[at], row[at].astype(np.int64), near[at]))
    return pa.table([np.concatenate(c) for c in zip(*found)], names=["taste", "other", "shared_artists", "jaccard"])


def _compared(tastes: DataFrame, k: int) -> DataFrame:
    """The ``k`` best partners of each taste: every block of tastes meets every other one once."""
    blocks = max(1, -(-tastes.count() // BLOCK))
    dealt = tastes.select("taste", "artists", F.pmod(F.xxhash64("taste"), F.lit(blocks)).alias("block"))
    each = F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))
    met = dealt.withColumn("other_block", F.explode(each)).select(
        F.least("block", "other_block").alias("a"), F.greatest("block", "other_block").alias("b"), "block", "taste", "artists")

    def best(table: pa.Table) -> pa.Table:
        first, last = table["a"][0], table["b"][0]
        left = table.filter(pc.equal(table["block"], first))
        return _best_of_blocks(k, first == last, left, left if first == last else table.filter(pc.equal(table["block"], last)))

    found = met.groupBy("a", "b").applyInArrow(best, "taste long, other long, shared_artists long, jaccard double")
    order = Window.partitionBy("taste").orderBy(F.desc("jaccard"), F.desc("shared_artists"), "other")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).drop("rank")


def similar_listeners(fans: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` listeners most like each listener, by the Jaccard index of their artists.

    ``fans`` holds distinct ``(listener_id, artist_id)`` pairs. Listeners with
    equal sets are compared once, under the smallest of their ids. The sets are
    dealt into blocks, and a task counts what all sets of two blocks share but
    returns only the best partners. So no pairs are stored, and the data
    shuffled is a copy of the sets for each block. Ties go to more shared
    artists, then to the smaller id.
    """
    checkpoint_root(fans.sparkSession)  # names the shared folder for checkpoints where none is named yet
    sets = _numbered(fans.where(F.col("listener_id").isNotNull())).groupBy("listener_id").agg(F.array_sort(F.collect_list("artist")).alias("artists"))
    smallest = Window.partitionBy("artists")
    own = sets.withColumn("taste", F.min("listener_id").over(smallest)).withColumn(
        "place", F.row_number().over(smallest.orderBy("listener_id"))).checkpoint()
    first = own.where(F.col("place") <= k + 1).select("taste", F.col("listener_id").alias("other_listener_id"), F.size("artists").cast("bigint").alias("n"))
    others = _compared(own.where(F.col("place") == 1), k).join(
        first.withColumnRenamed("taste", "other"), on="other").select("taste", "other_listener_id", "shared_artists", "jaccard")

    # partners with the very same artists come from the taste itself
    same = first.select("taste", "other_listener_id", F.col("n").alias("shared_artists"), F.lit(1.0).alias("jaccard"))
    pairs = own.select("listener_id", "taste").join(others.unionByName(same), on="taste").where(F.col("listener_id") != F.col("other_listener_id"))
    best = Window.partitionBy("listener_id").orderBy(F.desc("jaccard"), F.desc("shared_artists"), "other_listener_id")
    return pairs.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select(
        "listener_id", "rank", "other_listener_id", "shared_artists", "jaccard")


def communities(edges: DataFrame) -> DataFrame:
    """Connected components of ``edges(a, b)``: ``listener_id``, ``community`` (its smallest id) and ``size``.

    Every id follows the smallest label among its neighbours and then the
    label's own label, so labels travel ever farther in a round.
    """
    checkpoint_root(edges.sparkSession)
    both = edges.select("a", "b").unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct().checkpoint()
    labels = both.groupBy("a").agg(F.min("b").alias("near")).select("a", F.least("a", "near").alias("label")).checkpoint()
    before = None
    while (state := labels.agg(F.sum(F.col("label").cast("decimal(38,0)"))).first()[0]) != before:
        before = state
        near = both.join(labels.withColumnRenamed("a", "b"), on="b").groupBy("a").agg(F.min("label").alias("near"))
        hooked = labels.join(near, on="a").select("a", F.least("label", "near").alias("label"))
        above = hooked.select(F.col("a").alias("label"), F.col("label").alias("up"))
        labels = hooked.join(above, on="label").select("a", F.col("up").alias("label")).checkpoint()
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, on="label").select(F.col("a").alias("listener_id"), F.col("label").alias("community"), "size")
