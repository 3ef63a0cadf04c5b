"""Phrases whose words stand together more often than their parts would by chance.

Texts are counted in shards. Every shard holds its word sequences in a count
transducer for each range of beginnings; the transducers of a range are united
and their counts summed, and the parts of every phrase are looked up in the
transducers of their own ranges. Three quick counts of hashes come first: they
show which pairs and triples of words may be frequent, so that sequences with a
rare part and words outside any phrase, by far the most, are never spelled out.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from encore.llm import count_automata as automata
from encore.llm.storage import stored
from encore.llm.words import mix, runs, slices, word_hashes
from encore.sources.tables import read_table

#: Phrases have two to so many words.
LONGEST = 5
#: Phrases seen less often are no candidates.
LEAST = 100
#: Phrases returned for each language.
TOP = 2000

#: Texts are cut into pieces at these characters; phrases do not reach across them.
CUTS = np.zeros(256, bool)
CUTS[[*b".,;:!?", *range(10, 14)]] = True
#: Words are runs of anything else but space and tab.
INSIDE = ~CUTS
INSIDE[[9, 32]] = False

#: Size of the filters of frequent hashes. It is fixed; a fuller filter only spares less.
FILTER_BITS = 1 << 25
#: Hashes a worker holds before it sums them up.
PENDING = 1 << 21
#: Sequences a worker holds before it writes them as transducers.
SHARD = 1 << 19
#: Words of the sample that shows where to cut the ranges. It decides on their sizes, not on any count.
SAMPLE_WORDS = 2_000_000
#: Phrases looked up by one task.
QUERIES = 200_000

_ASCII_LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))


def _words(batch: pa.RecordBatch) -> Iterator[tuple]:
    """Per slice of texts: bytes, word starts and ends, piece of each word, hashes, language of each word."""
    langs = batch.column("lang").to_pylist()
    salt = {x: np.uint64(int.from_bytes(blake2b(x.encode(), digest_size=8).digest())) for x in set(langs)}
    for first, end, data, offsets in slices(batch.column("text")):
        hashes, at = word_hashes(data, offsets, INSIDE)
        if not len(hashes):
            continue
        inside = np.zeros(len(data) + 2, bool)
        inside[1:-1] = INSIDE[data]
        change = np.flatnonzero(inside[1:] != inside[:-1])
        border = offsets[(offsets > 0) & (offsets < len(data))]
        border = np.unique(border[inside[border] & inside[border + 1]])
        change = np.sort(np.concatenate([change, border, border]))
        row = np.repeat(np.arange(len(offsets) - 1), np.diff(at))
        piece = np.cumsum(CUTS[data])[change[::2]] + row
        salts = np.array([salt[x] for x in langs[first:end]], np.uint64)
        yield data, change[::2], change[1::2], piece, hashes, row + first, salts[row]


def _grams(piece: np.ndarray, hashes: np.ndarray, salts: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of the ``n`` words from each word on, and whether they lie in one piece."""
    if len(hashes) < n:
        return np.zeros(0, np.uint64), np.zeros(0, bool)
    last = len(hashes) - n + 1
    return mix(runs(hashes, n) ^ salts[:last]), piece[:last] == piece[n - 1:]


def _pairs(words: np.ndarray) -> np.ndarray:
    """Hash of each word and the next: the upper half of the first, then that of the second.

    Different pairs may share a hash. Hashes only show what may be frequent.
    """
    return words[:-1] >> np.uint64(32) << np.uint64(32) | words[1:] >> np.uint64(32)


def _has(known: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    spread = hashes ^ hashes >> np.uint64(29)
    return (known[(spread >> np.uint64(6)) % np.uint64(len(known))] >> (spread & np.uint64(63))) & np.uint64(1) == 1


def _triples(piece: np.ndarray, hashes: np.ndarray, salts: np.ndarray, pair: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of the three words from each word on, and whether both pairs in it are frequent."""
    return _grams(piece, hashes, salts, 3)[0], pair[:-1] & pair[1:]


def _hash_counts(batches: Iterator[pa.RecordBatch], words=None, pairs=None) -> Iterator[pa.RecordBatch]:
    """Counts of single words, of pairs of the frequent ``words``, or of triples made of frequent ``pairs``.

    Words come with the number of all words in their language, in rows without a hash.
    """
    pending, size, totals = [], 0, {}

    def summed() -> pa.RecordBatch:
        grams, counts = np.unique(np.concatenate(pending), return_counts=True)
        return pa.RecordBatch.from_arrays(
            [pa.array(grams.view(np.int64)), pa.nulls(len(grams), pa.string()), pa.array(counts)], names=["gram", "lang", "n"])

    for batch in batches:
        langs = batch.column("lang").to_pylist()
        for _, _, _, piece, hashes, row, salts in _words(batch):
            grams = _grams(piece, hashes, salts, 1)[0]
            if pairs is not None:
                triples, whole = _triples(piece, hashes, salts, _has(pairs.value, _pairs(grams)) & (piece[:-1] == piece[1:]))
                grams = triples[whole]
            elif words is None:
                for k, n in zip(*np.unique(row, return_counts=True)):
                    totals[langs[k]] = totals.get(langs[k], 0) + int(n)
            else:
                frequent = _has(words.value, grams >> np.uint64(32))
                grams = _pairs(grams)[frequent[:-1] & frequent[1:] & (piece[:-1] == piece[1:])]
            pending.append(grams)
            size += len(pending[-1])
            if size > PENDING:
                yield summed()
                pending, size = [], 0
    if size:
        yield summed()
    yield pa.RecordBatch.from_arrays([pa.nulls(len(totals), pa.int64()), pa.array(totals, pa.string()),
                                      pa.array(totals.values(), pa.int64())], names=["gram", "lang", "n"])


def _sequences(batches: Iterator[pa.RecordBatch], words, pairs, triples) -> Iterator[list[automata.Entry]]:
    """Sequences of frequent words, pairs and triples with their counts, the language first; sorted, one list for each shard."""
    spelled: dict[int, tuple[str, ...]] = {}
    known, found, times, waiting = np.zeros(0, np.uint64), [], [], 0

    def summed() -> tuple[np.ndarray, np.ndarray]:
        grams, place = np.unique(np.concatenate(found), return_inverse=True)
        return grams, np.bincount(place, np.concatenate(times)).astype(np.int64)

    def shard() -> list[automata.Entry]:
        return sorted((spelled[g], n) for g, n in zip(*(a.tolist() for a in summed())))

    for batch in batches:
        langs = batch.column("lang").to_pylist()
        for data, starts, ends, piece, hashes, row, salts in _words(batch):
            single = _grams(piece, hashes, salts, 1)[0]
            pair = _has(pairs.value, _pairs(single)) & (piece[:-1] == piece[1:])
            places = [np.flatnonzero(_has(words.value, single >> np.uint64(32)))]
            three, near = _triples(piece, hashes, salts, pair)
            near[near] = _has(triples.value, three[near])
            grams, whole = [single[places[0]]], pair
            for n in range(2, LONGEST + 1):
                if n > 2:
                    whole = near if n == 3 else whole[:-1] & near[n - 3:]
                places.append(np.flatnonzero(whole))
                grams.append(_grams(piece, hashes, salts, n)[0][places[-1]])
            seen, first, n_seen = np.unique(np.concatenate(grams), return_index=True, return_counts=True)
            length = np.repeat(np.arange(1, LONGEST + 1), [len(p) for p in places])[first]
            fresh = np.flatnonzero(~np.isin(seen, known, assume_unique=True))
            for gram, p, n in zip(seen[fresh].tolist(), np.concatenate(places)[first[fresh]].tolist(), length[fresh].tolist()):
                spelled[gram] = (langs[row[p]], *(
                    data[starts[k]:ends[k]].tobytes().translate(_ASCII_LOWER).decode() for k in range(p, p + n)))
            if len(fresh):
                known = np.sort(np.concatenate([known, seen[fresh]]))
            found.append(seen)
            times.append(n_seen)
            waiting += len(seen)
            if len(spelled) > SHARD:
                yield shard()
                spelled, known, found, times, waiting = {}, known[:0], [], [], 0
            elif waiting > PENDING:
                found, times = ([a] for a in summed())
                waiting = 0
    if spelled:
        yield shard()


def _sampled(batches: Iterator[pa.RecordBatch], *frequent) -> Iterator[pa.RecordBatch]:
    for shard in _sequences(batches, *frequent):
        yield pa.RecordBatch.from_arrays([pa.array([list(s) for s, _ in shard[::50]], pa.list_(pa.string()))], names=["words"])


def _shards(batches: Iterator[pa.RecordBatch], cuts: list[tuple], *frequent) -> Iterator[pa.RecordBatch]:
    """A transducer for each shard and range."""
    for shard in _sequences(batches, *frequent):
        borders = [0, *(bisect_right(shard, (c,)) for c in cuts), len(shard)]
        for k, (a, b) in enumerate(zip(borders, borders[1:])):
            if a < b:
                yield pa.RecordBatch.from_arrays([pa.array([k], pa.int64()), *automata.to_columns([automata.built(shard[a:b])])],
                                                 names=["range", "ends", "n_arcs", "word", "next", "weight"])


def _united(least: int, table: pa.Table) -> pa.Table:
    """The transducer of a range from those of all shards."""
    whole = automata.union(map(automata.from_columns, table.to_pylist()), least)
    return pa.table([table.column("range")[:1], *automata.to_columns([whole])],
                    names=["range", "ends", "n_arcs", "word", "next", "weight"])


def _parts(batches: Iterator[pa.RecordBatch], cuts: list[tuple]) -> Iterator[pa.RecordBatch]:
    """Both parts of every phrase for every way to cut it in two, with the range that knows the part."""
    names = ["lang", "phrase", "a", "size", "cut", "first", "part", "range"]
    for batch in batches:
        for row in batch.to_pylist():
            out = []
            for (lang, *words), n in automata.entries(automata.from_columns(row)):
                for cut in range(1, len(words)):
                    for first, part in ((True, words[:cut]), (False, words[cut:])):
                        out.append((lang, " ".join(words), n, len(words), cut, first, " ".join(part), bisect_right(cuts, (lang, *part))))
                if len(out) > 20_000:
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*out)], names=names)
                    out = []
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*out)], names=names)


def _looked_up(transducers: pa.Table, parts: pa.Table) -> pa.Table:
    """The parts with their counts."""
    count = automata.finder(automata.from_columns(transducers.to_pylist()[0])) if len(parts) else None
    found = [count((lang, *part.split(" "))) for lang, part in zip(parts["lang"].to_pylist(), parts["part"].to_pylist())]
    return parts.drop_columns(["range", "task"]).append_column("f", pa.array(found, pa.int64()))


def _filter(hashes: DataFrame):
    """A broadcast filter of ``hashes(h)``."""
    spread = hashes.select(F.expr("h ^ shiftrightunsigned(h, 29)").alias("s"))
    slot = F.pmod(F.shiftrightunsigned("s", 6), F.lit(FILTER_BITS // 64))
    filled = (spread.groupBy(slot.alias("slot")).agg(F.bit_or(F.expr("shiftleft(1L, cast(s & 63 AS int))")).alias("bits")).toArrow())
    known = np.zeros(FILTER_BITS // 64, np.uint64)
    known[filled["slot"].to_numpy()] = filled["bits"].to_numpy().view(np.uint64)
    return hashes.sparkSession.sparkContext.broadcast(known)


def collocations(docs: DataFrame, least: int = LEAST, top: int = TOP) -> DataFrame:
    """The best phrases of ``docs(text, lang)`` for each language.

    Phrases of two to five words seen at least ``least`` times are scored at
    the cut that speaks least for them: 1000 times how much more often the
    words stand together than the two parts would by chance. A phrase is left
    out if some longer one holds it and is as frequent. Returns ``lang``,
    ``rank``, ``phrase``, ``a`` (its count), ``l`` and ``r`` (those of the
    parts), ``n`` (all words of the language) and ``score``. A null text is
    empty; a null language is ``und``. Repeated rows count as often as they
    occur; of phrases with equal scores the more frequent comes first, then
    the one that sorts first.
    """
    spark = docs.sparkSession
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    counts = stored(texts.mapInArrow(_hash_counts, "gram long, lang string, n long")
                    .groupBy("gram", "lang").agg(F.sum("n").alias("n")).where((F.col("n") >= least) | F.col("gram").isNull()), "word-counts")
    totals = counts.where("gram IS NULL").select("lang", "n")
    frequent = _filter(counts.where("gram IS NOT NULL").select(F.shiftrightunsigned("gram", 32).alias("h")))

    def often(*known) -> DataFrame:
        found = texts.mapInArrow(lambda b: _hash_counts(b, *known), "gram long, lang string, n long").where("gram IS NOT NULL")
        return found.groupBy(F.col("gram").alias("h")).agg(F.sum("n").alias("n")).where(F.col("n") >= least).select("h")

    together = stored(often(frequent), "pairs")
    pairs = _filter(together)
    triples = _filter(often(None, pairs))
    words = _filter(together.select(F.explode(F.array(F.shiftrightunsigned("h", 32), F.expr("h & 4294967295"))).alias("h")))

    n_words = totals.agg(F.sum("n")).first()[0] or 0
    sample = texts.sample(min(1.0, SAMPLE_WORDS / max(n_words, 1)), seed=1).mapInArrow(
        lambda b: _sampled(b, words, pairs, triples), "words array<string>").distinct()
    seen = sorted(tuple(r[0]) for r in sample.collect())
    ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    cuts = sorted({seen[len(seen) * k // ranges] for k in range(1, ranges)}) if seen else []

    columns = f"range long, {automata.COLUMNS}"
    shards = texts.mapInArrow(lambda b: _shards(b, cuts, words, pairs, triples), columns)
    whole = stored(shards.groupBy("range").applyInArrow(lambda t: _united(least, t), columns), "count-transducers")
    parts = stored(whole.mapInArrow(lambda b: _parts(b, cuts), "lang string, phrase string, a long, size long, cut long, "
                                    "first boolean, part string, range long"), "phrase-parts")
    tasks = parts.groupBy("range").agg(F.ceil(F.count("*") / QUERIES).alias("tasks"))  # one row for each range
    asked = (parts.join(F.broadcast(tasks), "range")
             .withColumn("task", F.pmod(F.xxhash64("phrase", "cut"), "tasks")).drop("tasks"))
    answering = (whole.join(F.broadcast(tasks), "range")
                 .withColumn("task", F.explode(F.sequence(F.lit(0).cast("long"), F.col("tasks") - 1))).drop("tasks"))
    found = stored(answering.groupBy("range", "task").cogroup(asked.groupBy("range", "task")).applyInArrow(
        _looked_up, "lang string, phrase string, a long, size long, cut long, first boolean, part string, f long"), "part-counts")

    inner = (found.where((F.col("f") == F.col("a")) & (F.when(F.col("first"), F.col("cut")).otherwise(F.col("size") - F.col("cut")) == F.col("size") - 1))
             .select("lang", F.col("part").alias("phrase")).distinct())
    cut = (found.groupBy("lang", "phrase", "a", "cut").agg(F.max(F.when(F.col("first"), F.col("f"))).alias("l"),
                                                           F.max(F.when(~F.col("first"), F.col("f"))).alias("r"))
           .join(F.broadcast(totals), "lang"))
    wide = {c: F.col(c).cast("decimal(19,0)") for c in "alnr"}
    cut = cut.withColumn("above", wide["a"] * wide["n"] * 1000).withColumn("below", wide["l"] * wide["r"])
    scored = (cut.withColumn("score", F.expr("above div below"))
              .groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct("score", "cut", "l", "r")).alias("least"))
              .join(inner, ["lang", "phrase"], "left_anti").select("lang", "phrase", "a", "n", "least.*"))
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    # the best of every share first, so that no task sorts a whole language
    shares = scored.withColumn("share", F.pmod(F.xxhash64("phrase"), F.lit(64)))
    best = (shares.withColumn("rank", F.row_number().over(Window.partitionBy("lang", "share").orderBy(*order))).where(F.col("rank") <= top)
            .withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order))).where(F.col("rank") <= top))
    return best.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def document_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The best 2,000 phrases of every language of ``documents``."""
    return collocations(read_table(spark, folder, "documents"))
