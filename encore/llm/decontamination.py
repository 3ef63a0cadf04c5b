"""Benchmark passages in a corpus, found by winnowing.

Every ten-word window of a text selects its smallest five-word hash. A window
that occurs in both a document and a benchmark item selects the same hash in
both, so a join on selected hashes misses no shared window. Joined hits are
extended word by word, and only whole shared windows count.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from encore.llm.storage import stored
from encore.llm.words import ALPHANUMERIC, runs, slices, word_hashes
from encore.sources.tables import read_table

GRAM = 5
#: Shared passages of so many words are found; a shorter item counts as one window of its own length.
SPAN = 10
#: Words kept around a selected hash: enough for every window that holds it.
AROUND = SPAN - GRAM
#: Size of the filter that spares the join hashes no item has. Its size is fixed; a fuller one only spares less.
FILTER_BITS = 1 << 24

PRINTS = "array<struct<print:long,at:int,words:binary>>"


def selected(hashes: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Positions of the hashes that the windows within each text select."""
    n = len(hashes) - SPAN + 1
    if n <= 0:
        return np.zeros(0, np.int64)
    grams = runs(hashes, GRAM)
    least, place = grams[:n].copy(), np.arange(n)
    for k in range(1, SPAN - GRAM + 1):
        ahead = grams[k: k + n]
        smaller = ahead < least
        least[smaller] = ahead[smaller]
        place[smaller] = np.flatnonzero(smaller) + k
    within = np.zeros(n, bool)
    lengths = np.diff(at)
    whole = lengths >= SPAN
    for a, b in zip(at[:-1][whole].tolist(), at[1:][whole].tolist()):
        within[a: b - SPAN + 1] = True
    return np.unique(place[within])


def _surroundings(hashes: np.ndarray, first: int, end: int, p: int, missing: int) -> bytes:
    """The words around the five from ``p``; ``missing`` stands for those beyond the text."""
    out = np.full(GRAM + 2 * AROUND, missing, np.uint64)
    a, b = max(first, p - AROUND), min(end, p + GRAM + AROUND)
    out[a - p + AROUND: b - p + AROUND] = hashes[a:b]
    return out.tobytes()


def _prints(batches: Iterator[pa.RecordBatch], key: str, short: list[int] | None,
            known: np.ndarray | None) -> Iterator[pa.RecordBatch]:
    """Per text its number of words and its selected hashes.

    For items (``known`` is None) a text of fewer than ``SPAN`` words gives
    the hash of all its words. For documents, runs of the lengths ``short``
    are hashed as well, and only hashes in the filter ``known`` are kept.
    """
    def may_match(prints: np.ndarray) -> np.ndarray:
        return known[(prints >> np.uint64(6)) % np.uint64(len(known))] >> (prints & np.uint64(63)) & np.uint64(1) > 0

    for batch in batches:
        counts, found = [], []
        for first, end, data, offsets in slices(batch.column("text")):
            hashes, at = word_hashes(data, offsets, ALPHANUMERIC)
            rows: list[list[dict]] = [[] for _ in range(first, end)]
            places = selected(hashes, at)
            grams = runs(hashes, GRAM)[places]
            if known is not None:
                keep = may_match(grams)
                places, grams = places[keep], grams[keep]
            text = np.searchsorted(at, places, "right") - 1
            for p, g, t in zip(places.tolist(), grams.view(np.int64).tolist(), text.tolist()):
                rows[t].append({"print": g, "at": p - int(at[t]),
                                "words": _surroundings(hashes, int(at[t]), int(at[t + 1]), p, known is None)})
            for length in short if short is not None else range(1, SPAN):
                grams = runs(hashes, length)
                if known is None:
                    places = at[:-1][np.diff(at) == length]
                else:
                    places = np.flatnonzero(may_match(grams))
                text = np.searchsorted(at, places, "right") - 1
                for p, g, t in zip(places.tolist(), grams[places].view(np.int64).tolist(), text.tolist()):
                    if p + length <= at[t + 1]:
                        rows[t].append({"print": g, "at": p - int(at[t]), "words": bytes([length])})
            counts += np.diff(at).tolist()
            found += rows
        yield pa.RecordBatch.from_arrays(
            [batch.column(key), pa.array(counts, pa.int64()),
             pa.array(found, pa.list_(pa.struct([("print", pa.int64()), ("at", pa.int32()), ("words", pa.binary())])))],
            names=[key, "n_words", "prints"])


def _extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The shared words around each joined hash, where they make a whole window."""
    middle = slice(AROUND, AROUND + GRAM)
    for batch in batches:
        at = batch.column("at").to_numpy()
        ours, theirs = batch.column("words").to_pylist(), batch.column("item_words").to_pylist()
        start, end = at.copy(), at.copy()
        for length in {w[0] for w in ours if len(w) == 1}:
            end[[k for k, (a, b) in enumerate(zip(ours, theirs)) if a == b == bytes([length])]] += length
        long = [k for k, (a, b) in enumerate(zip(ours, theirs)) if len(a) > 1 and len(b) > 1]
        if long:
            same = (np.frombuffer(b"".join(ours[k] for k in long), np.uint64)
                    == np.frombuffer(b"".join(theirs[k] for k in long), np.uint64)).reshape(len(long), -1)
            left = np.logical_and.accumulate(same[:, :AROUND][:, ::-1], axis=1).sum(1)
            right = np.logical_and.accumulate(same[:, AROUND + GRAM:], axis=1).sum(1)
            whole = same[:, middle].all(1) & (left + GRAM + right >= SPAN)
            start[long] -= left * whole
            end[long] += (GRAM + right) * whole
        keep = pa.array(end > start)
        yield pa.RecordBatch.from_arrays(
            [batch.column("text_key"), batch.column("item_id"), pa.array(start.astype(np.int64)),
             pa.array(end.astype(np.int64))], names=["text_key", "item_id", "start", "end"]).filter(keep)


def shared_passages(docs: DataFrame, items: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Find the passages that ``docs(doc_id, text)`` share with ``items(item_id, text)``.

    Returns two tables. The first has one row per row of ``docs``: ``doc_id``,
    ``text_key`` (a hash of the text, null for null) and ``n_words``. The
    second has the shared passages: ``text_key``, ``item_id``, and the first
    word and the end of the passage in the document, counted in words. A null
    or empty text has no words and shares nothing.
    """
    prints = items.select("item_id", "text").mapInArrow(
        lambda b: _prints(b, "item_id", None, None), f"item_id {dict(items.dtypes)['item_id']}, n_words long, prints {PRINTS}")
    prints = stored(prints.select("item_id", "n_words", F.explode("prints").alias("p"))
                    .select("item_id", "n_words", "p.print", F.col("p.words").alias("item_words")).distinct(), "item-prints")
    short = [r[0] for r in prints.where(F.col("n_words") < SPAN).select("n_words").distinct().collect()]
    slots = FILTER_BITS // 64
    slot = F.pmod(F.shiftrightunsigned("print", 6), F.lit(slots))
    bit = F.expr("shiftleft(1L, cast(print & 63 AS int))")
    filled = prints.groupBy(slot.alias("slot")).agg(F.bit_or(bit).alias("bits")).toArrow()
    known = np.zeros(slots, np.uint64)
    known[filled["slot"].to_numpy()] = filled["bits"].to_numpy().view(np.uint64)
    shared = docs.sparkSession.sparkContext.broadcast(known)

    key = F.when(F.col("text").isNotNull(), F.xxhash64("text"))
    texts = docs.select(F.struct("doc_id", key.alias("text_key")).alias("row"), "text")
    rows = stored(texts.mapInArrow(
        lambda b: _prints(b, "row", short, shared.value),
        f"row struct<doc_id:{dict(docs.dtypes)['doc_id']},text_key:long>, n_words long, prints {PRINTS}")
        .select("row.*", "n_words", "prints"), "prints")
    hits = (rows.where(F.size("prints") > 0).select("text_key", F.explode("prints").alias("p"))
            .select("text_key", "p.*").distinct().join(prints.drop("n_words"), "print"))
    passages = hits.select("text_key", "at", "words", "item_id", "item_words").mapInArrow(
        _extend, f"text_key long, item_id {dict(items.dtypes)['item_id']}, start long, end long")
    return rows.drop("prints"), passages


def contamination(docs: DataFrame, items: DataFrame) -> DataFrame:
    """How much of each document occurs in the items.

    One row per row of ``docs``: ``doc_id``, ``text_key``, ``n_words``,
    ``n_hit`` (words within shared passages), ``n_items`` and ``items`` (the
    ids of the items, sorted as strings).
    """
    rows, passages = shared_passages(docs, items)
    passages = stored(passages.distinct(), "passages")
    before = (Window.partitionBy("text_key").orderBy("start", "end")
              .rowsBetween(Window.unboundedPreceding, -1))
    fresh = F.col("end") - F.greatest("start", F.coalesce(F.max("end").over(before), F.lit(0)))
    words = (passages.select("text_key", "start", "end").distinct()
             .select("text_key", F.greatest(fresh, F.lit(0)).alias("fresh"))
             .groupBy("text_key").agg(F.sum("fresh").alias("n_hit")))
    found = (passages.select("text_key", F.col("item_id").cast("string").alias("item")).distinct()
             .groupBy("text_key").agg(F.array_sort(F.collect_list("item")).alias("items")))
    out = rows.join(words.join(found, "text_key"), "text_key", "left")
    return out.select("doc_id", "text_key", "n_words", F.coalesce("n_hit", F.lit(0).cast("long")).alias("n_hit"),
                      F.coalesce(F.size("items"), F.lit(0)).cast("long").alias("n_items"),
                      F.coalesce("items", F.array().cast("array<string>")).alias("items"))


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its words in benchmark passages and a digest of the items they come from."""
    found = contamination(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", "n_items",
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))


def without_shared_passages(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The documents that share no passage with any item; all columns stay."""
    _, passages = shared_passages(docs, items)
    hit = passages.select(F.col("text_key").alias("hit_key")).distinct()
    return docs.join(hit, F.xxhash64(docs["text"]) == hit["hit_key"], "left_anti")
