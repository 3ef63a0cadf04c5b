"""Near-duplicate documents by a chosen-path set similarity join.

A document is its set of distinct five-word shingles. Independent trees branch
the documents by minwise-chosen shingles: in one tree, two documents follow
the same branch with a probability equal to their similarity, so documents
that stay together are similar. A branch with few documents is compared
exhaustively; a larger one branches again. Sixteen trees leave a pair at the
limit of similarity apart with a probability below one in a thousand even
where each must branch twice, and similar pairs far less often.

Comparisons inside branches use sketches and only gather candidate groups.
Each candidate group's full sets then meet once, and links are confirmed there.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm.components import connected_components
from encore.llm.storage import stored
from encore.llm.words import SPACED, mix, runs, slices, word_hashes
from encore.sources.tables import read_table

SHINGLE_WORDS = 5
#: Documents link if 100 * shared >= MIN_PERCENT * union.
MIN_PERCENT = 75
TREES = 16
LEVELS = 3
#: A branch of more documents branches again, up to the last level.
SMALL_NODE = 64
#: A last branch or candidate group that weighs more is compared in parts of about this weight.
GROUP_PART = 4096
#: A text weighs one, or more if it has more shingles than this, so that a part's memory is bounded.
SHINGLES_PER_WEIGHT = 2048
#: Members that every part of a divided branch or group shares, so that most members are connected at once.
PIVOTS = 4
#: Candidates share at least this many of the TREES * LEVELS minwise values (36 are expected at the limit).
SKETCH_MATCHES = 23

_SEEDS = mix(np.arange(1, TREES * LEVELS + 1, dtype=np.uint64)) | np.uint64(1)


def shingle_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text.

    A text of fewer than five words has one shingle, all its words; a null
    text or one without words has none.
    """
    for first, end, data, offsets in slices(texts):
        hashes, at = word_hashes(data, offsets, SPACED)
        shingles = runs(hashes, SHINGLE_WORDS)
        for a, b in zip(at[:-1].tolist(), at[1:].tolist()):
            if b - a >= SHINGLE_WORDS:
                yield np.unique(shingles[a: b - SHINGLE_WORDS + 1])
            else:
                yield runs(hashes[a:b], b - a) if b > a else hashes[:0]


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per document: its set's size, a 64-bit id of the set, and its minwise values."""
    for batch in batches:
        sizes, ids, minima = [], [], []
        for s in shingle_sets(batch.column("text")):
            sizes.append(len(s))
            if len(s):
                ids.append(int.from_bytes(hashlib.blake2b(s.tobytes(), digest_size=8).digest(), "little", signed=True))
                minima.append(np.array([(s * seed).min() for seed in _SEEDS]).tobytes())
            else:
                ids.append(None)
                minima.append(None)
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("text_key"), pa.array(sizes, pa.int64()),
             pa.array(ids, pa.int64()), pa.array(minima, pa.binary())],
            names=["doc_id", "text_key", "n_shingles", "set_id", "minima"])


def _paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per set and tree: the branch the set takes at each level."""
    for batch in batches:
        if not len(batch):
            continue
        minima = np.frombuffer(b"".join(batch.column("minima").to_pylist()), np.uint64)
        minima = minima.reshape(len(batch), TREES, LEVELS)
        path = np.arange(1, TREES + 1, dtype=np.uint64)[None, :]
        nodes = []
        for level in range(LEVELS):
            path = mix(path * np.uint64(0x9E3779B97F4A7C15) ^ minima[:, :, level])
            nodes.append(pa.array(path.ravel().view(np.int64)))
        ids = np.repeat(batch.column("set_id").to_numpy(), TREES)
        yield pa.RecordBatch.from_arrays([pa.array(ids), *nodes],
                                         names=["set_id", *(f"node{k}" for k in range(LEVELS))])


def _by_group(batches: Iterator[pa.RecordBatch], key: str, value, unique: str = "set_id"):
    """``(group, ids, values)`` from rows sorted by ``key``; ``value`` turns a batch into a list."""
    now, ids, values = None, [], []
    for batch in batches:
        for k, i, v in zip(batch.column(key).to_pylist(), batch.column(unique).to_pylist(), value(batch)):
            if k != now:
                if len(ids) > 1:
                    yield now, ids, values
                now, ids, values = k, [], []
            if not ids or ids[-1] != i:  # rows are sorted by id within a group
                ids.append(i)
                values.append(v)
    if len(ids) > 1:
        yield now, ids, values


def _link_batch(a: list[int], b: list[int]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], names=["a", "b"])


def _spread(similar, n: int) -> Iterator[tuple[int, int]]:
    """Links that connect what ``similar`` connects among ``n`` items.

    ``similar(i, rest)`` tells which of ``rest`` are similar to ``i``. Every
    item reached is compared with all not yet reached, so no connection is
    missed, and a group of copies takes few rounds.
    """
    rest = np.arange(n)
    while len(rest):
        start, rest = rest[0], rest[1:]
        queue = [start]
        while queue and len(rest):
            hit = similar(queue.pop(), rest)
            found, rest = rest[hit], rest[~hit]
            queue.extend(found.tolist())
            yield from ((int(start), int(x)) for x in found)


def _compare_sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Candidate links within each branch, or part of one."""
    a, b = [], []
    for _, ids, values in _by_group(batches, "part", lambda x: x.column("minima").to_pylist()):
        sketch = np.frombuffer(b"".join(values), np.uint64).reshape(len(ids), -1)
        if len(ids) == 2:
            if np.count_nonzero(sketch[0] == sketch[1]) >= SKETCH_MATCHES:
                a.append(ids[0]), b.append(ids[1])
            continue
        for i, j in _spread(lambda i, rest: (sketch[rest] == sketch[i]).sum(1) >= SKETCH_MATCHES, len(ids)):
            a.append(ids[i]), b.append(ids[j])
        if len(a) > 50_000:
            yield _link_batch(a, b)
            a, b = [], []
    yield _link_batch(a, b)


def _confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links on full sets within each candidate group (or part of one)."""
    for _, ids, sets in _by_group(batches, "part", lambda x: list(shingle_sets(x.column("text")))):
        sizes = np.array([len(s) for s in sets])
        starts = np.cumsum(sizes) - sizes
        _, tokens = np.unique(np.concatenate(sets), return_inverse=True)
        marked = np.zeros(int(tokens.max()) + 1, np.int64)

        def similar(i: int, rest: np.ndarray) -> np.ndarray:
            own = tokens[starts[i]: starts[i] + sizes[i]]
            marked[own] = 1
            if 4 * len(rest) > len(sizes):
                shared = np.add.reduceat(marked[tokens], starts)[rest]
            else:
                shared = np.array([marked[tokens[starts[j]: starts[j] + sizes[j]]].sum() for j in rest])
            marked[own] = 0
            return 100 * shared >= MIN_PERCENT * (sizes[rest] + sizes[i] - shared)

        links = [(ids[i], ids[j]) for i, j in _spread(similar, len(ids))]
        if links:
            yield _link_batch(*map(list, zip(*links)))


def _share(seed: int, total: Column) -> tuple[Column, Column]:
    """How many parts a ``total`` weight needs, and the part that a set falls into."""
    parts = F.ceil(total / GROUP_PART).cast("long")
    return parts, F.pmod(F.xxhash64("set_id", F.lit(seed)), parts)


def _every(parts: Column) -> Column:
    return F.explode(F.sequence(F.lit(0).cast("long"), parts - 1))


def _parts(groups: DataFrame) -> DataFrame:
    """``(part, set_id)``: groups dealt into parts that share the group's pivots."""
    parts, own = _share(0, F.col("total"))
    small = groups.where(F.col("total") <= GROUP_PART).select(F.col("node").alias("part"), "set_id")
    large = groups.where(F.col("total") > GROUP_PART)
    # one pivot from each of PIVOTS slices of a group: an aggregate, so no group is gathered
    pivots = (large.groupBy("node", F.pmod(F.xxhash64("set_id"), F.lit(PIVOTS)).alias("slice"))
              .agg(F.min("set_id").alias("set_id"), F.first("total").alias("total"))
              .select("node", "set_id", _every(parts).alias("p")))
    dealt = large.select("node", "set_id", own.alias("p")).unionByName(pivots)
    return small.unionByName(dealt.select(F.xxhash64("node", "p").alias("part"), "set_id"))


def _left_apart(groups: DataFrame, found: DataFrame) -> DataFrame:
    """``(part, set_id)`` of what remains to compare in divided groups.

    Sets outside the largest component of their group meet every part of it.
    Sets within that component are connected already.
    """
    placed = stored(groups.where(F.col("total") > GROUP_PART).join(found.withColumnRenamed("id", "set_id"), "set_id", "left")
                    .withColumn("component", F.coalesce("component", "set_id")), "divided-groups")
    largest = (placed.groupBy("node", "component").agg(F.count("*").alias("n"))
               .groupBy("node").agg(F.max(F.struct("n", "component"))["component"].alias("largest")))
    apart = placed.join(largest, "node").where("component <> largest")
    apart_total = apart.groupBy("node").agg(F.sum("weight").alias("apart_total"))
    (rows, row), (columns, column) = _share(1, F.col("apart_total")), _share(0, F.col("total"))
    sides = (apart.join(apart_total, "node").select("node", "set_id", row.alias("i"), _every(columns).alias("j")),
             placed.join(apart_total, "node").select("node", "set_id", _every(rows).alias("i"), column.alias("j")))
    return sides[0].unionByName(sides[1]).select(F.xxhash64("node", "i", "j").alias("part"), "set_id")


def _connected(groups: DataFrame, compare: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``(id, component)`` of the sets that links within ``groups(node, set_id, weight, total)`` connect.

    ``compare`` finds the links within parts of bounded weight. No link is
    lost to the division of a large group.
    """
    links = stored(compare(_parts(groups)), "links-in-parts")
    found = connected_components(links)
    if groups.where(F.col("total") > GROUP_PART).isEmpty():
        return found
    return connected_components(links.unionByName(compare(_left_apart(groups, found))))


def _small_nodes(paths: DataFrame) -> DataFrame:
    """``(node, set_id, weight, total)`` of the branches to compare: small ones, and all of the last level."""
    found = None
    for level in range(LEVELS):
        node = f"node{level}"
        sizes = paths.groupBy(node).agg(F.count("*").alias("total")).where("total > 1")
        rows = stored(paths.drop("total").join(sizes, node), "nodes")
        ready = rows if level == LEVELS - 1 else rows.where(F.col("total") <= SMALL_NODE)
        ready = ready.select(F.col(node).alias("node"), "set_id", F.lit(1).alias("weight"), "total")
        found = ready if found is None else found.unionByName(ready)
        paths = rows.where(F.col("total") > SMALL_NODE)
    return found


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Group near-duplicate documents.

    ``docs`` has ``doc_id`` (long) and ``text``; other columns are ignored.
    Returns one row per row of ``docs``: ``doc_id``, ``n_shingles``,
    ``component_id`` (the smallest id reachable over links), ``kept`` (whether
    that is the document itself), ``text_key`` (a hash of the text, null for a
    null text) and ``group_id`` (the same within a group, null without words).
    A text without words links with nothing. Repeated rows get equal results. Null ids are never a component's id, unless all are null.
    """
    texts = docs.select("doc_id", "text", F.when(F.col("text").isNotNull(), F.xxhash64("text")).alias("text_key"))
    rows = stored(texts.select("doc_id", "text_key", "text").mapInArrow(
        _describe, "doc_id long, text_key long, n_shingles long, set_id long, minima binary"), "shingles")
    sets = rows.where("set_id is not null")
    # one text stands for each set, whatever number of documents share it
    sets = stored(sets.groupBy("set_id").agg(
        F.min("doc_id").alias("first_id"), F.min(F.struct("text_key", "doc_id")).alias("shown"),
        F.first("n_shingles").alias("n_shingles"), F.first("minima").alias("minima")), "sets")

    paths = sets.select("set_id", "minima").mapInArrow(
        _paths, "set_id long, " + ", ".join(f"node{k} long" for k in range(LEVELS)))

    def sketched(parts: DataFrame) -> DataFrame:
        return (parts.join(sets.select("set_id", "minima"), "set_id").repartition("part")
                .sortWithinPartitions("part", "set_id").mapInArrow(_compare_sketches, "a long, b long"))

    def confirmed(parts: DataFrame) -> DataFrame:
        shown = parts.join(sets.select("set_id", "shown.*"), "set_id").withColumnRenamed("doc_id", "shown_id")
        full = texts.join(shown, "text_key").where("doc_id <=> shown_id").select("part", "set_id", "text")
        return (full.repartition("part").sortWithinPartitions("part", "set_id")
                .mapInArrow(_confirm, "a long, b long"))

    groups = _connected(_small_nodes(paths), sketched).toDF("set_id", "node")
    weight = F.greatest(F.lit(1), F.ceil(F.col("n_shingles") / SHINGLES_PER_WEIGHT))
    groups = groups.join(sets.select("set_id", weight.alias("weight")), "set_id")
    groups = stored(groups.join(groups.groupBy("node").agg(F.sum("weight").alias("total")), "node"), "candidates")
    linked = _connected(groups, confirmed).withColumnRenamed("id", "set_id")

    of_set = (sets.select("set_id", "first_id").join(linked, "set_id", "left")
              .select("set_id", "first_id", F.coalesce("component", "set_id").alias("group_id")))
    smallest = of_set.groupBy("group_id").agg(F.min("first_id").alias("component_id"))
    out = (rows.drop("minima").join(of_set.drop("first_id").join(smallest, "group_id"), "set_id", "left"))
    component = F.coalesce("component_id", "doc_id")
    return out.select("doc_id", "n_shingles", component.alias("component_id"),
                      F.coalesce(F.col("doc_id") == component, F.lit(False)).alias("kept"), "text_key", "group_id")


def without_near_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each group: the smallest id (null last), then the smallest text hash.

    Of repeated rows one stays. Texts without words are in no group and all stay.
    """
    found = near_duplicates(docs).where("group_id is not null")
    chosen = found.groupBy("group_id").agg(
        F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "text_key")).alias("c")).select("c.doc_id", "c.text_key")
    key = "text_key"
    while key in docs.columns:
        key += "_"
    keyed = docs.withColumn(key, F.xxhash64("text"))
    one = keyed.join(chosen, (keyed[key] == chosen["text_key"]) & keyed["doc_id"].eqNullSafe(chosen["doc_id"]), "left_semi")
    worded = F.coalesce(F.col("text").rlike(r"[^ \t-\r]"), F.lit(False))
    return one.dropDuplicates([key, "doc_id"]).drop(key).unionByName(docs.where(~worded))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the smallest id among its near duplicates, and whether it is that one."""
    found = near_duplicates(read_table(spark, folder, "documents"))
    return found.select("doc_id", "n_shingles", "component_id", "kept")
