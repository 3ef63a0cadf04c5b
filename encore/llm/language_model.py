"""Scoring texts by a bigram model with deleted interpolation.

A word's probability mixes its share among the words that followed the same
word (maximum likelihood) with its smoothed share among all words. The mixture
weight depends on how often the context was seen; expectation-maximisation
fits it on counts from which the word being predicted is taken out.

Documents are worked on in blocks of bounded size. A block asks for the counts
of its distinct words and pairs of words only, so a word that is in every text
is asked for once a block, and no table of counts is sent to all workers.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm.storage import stored
from encore.llm.words import SPACED, mix, slices, word_hashes
from encore.sources.tables import read_table

#: Characters of text in a block, about.
BLOCK_CHARS = 16_000_000
#: Added to every word's count.
SMOOTHING = 0.1
#: The end of a text is a word of its own, and the context of the next text's first word.
END = np.uint64(0x5851F42D4C957F2D)
#: Contexts fall into buckets by the power of two of their count.
BUCKETS = 48
#: Likelihood ratios are counted in steps of a sixteenth of a power of two when weights are fitted.
STEPS, LOWEST = 16, -100


def _tokens(texts: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The words of all texts, each text closed by ``END``, and where each text begins."""
    parts, lengths = [], []
    for _, _, data, offsets in slices(texts):
        hashes, at = word_hashes(data, offsets, SPACED)
        parts.append(np.insert(hashes, at[1:], END))
        lengths.append(np.diff(at) + 1)
    lengths = np.concatenate(lengths)
    return np.concatenate(parts), np.concatenate([[0], np.cumsum(lengths)])


def _contexts(tokens: np.ndarray) -> np.ndarray:
    return np.concatenate([[END], tokens[:-1]])


def _pairs(tokens: np.ndarray) -> np.ndarray:
    return mix(_contexts(tokens) * np.uint64(0x9E3779B97F4A7C15) ^ tokens)


def _requests(parts: int):
    """For a block of texts: its distinct words and pairs with their counts in training texts, dealt by hash."""
    def run(block: pa.Table) -> pa.Table:
        tokens, at = _tokens(block.column("text"))
        trained = np.repeat(~block.column("held_out").to_numpy(), np.diff(at))
        rows: dict[str, list] = {"part": [], "pairs": [], "keys": [], "counts": []}
        for pairs, keys in ((False, tokens), (True, _pairs(tokens))):
            keys, place = np.unique(keys, return_inverse=True)
            counts = np.bincount(place[trained], minlength=len(keys)).astype(np.uint32)
            part = (keys >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)  # ranges of keys, so they stay sorted
            for a, b in _runs(part):
                rows["part"].append(int(part[a]))
                rows["pairs"].append(pairs)
                rows["keys"].append(keys[a:b].tobytes())
                rows["counts"].append(counts[a:b].tobytes())
        n = len(rows["part"])
        return pa.table({"part": pa.array(rows["part"], pa.int64()), "block": pa.repeat(block.column("block")[0], n),
                         "pairs": rows["pairs"], "keys": pa.array(rows["keys"], pa.binary()),
                         "counts": pa.array(rows["counts"], pa.binary())})

    return run


def _runs(sorted_values: np.ndarray) -> Iterator[tuple[int, int]]:
    cuts = np.flatnonzero(np.diff(sorted_values)) + 1
    return zip([0, *cuts.tolist()], [*cuts.tolist(), len(sorted_values)])


def _totals(part: pa.Table) -> pa.Table:
    """Replace the counts of each block by those of all blocks; add how many words there are, and tokens."""
    keys = [np.frombuffer(k, np.uint64) for k in part.column("keys").to_pylist()]
    unique, place = np.unique(np.concatenate(keys), return_inverse=True)
    totals = np.zeros(len(unique), np.int64)
    np.add.at(totals, place, np.frombuffer(b"".join(part.column("counts").to_pylist()), np.uint32))
    ends = np.cumsum([len(k) for k in keys])
    found = [totals[p].astype(np.uint32 if totals.max() < 1 << 32 else np.uint64).tobytes() for p in np.split(place, ends[:-1])]
    n = part.num_rows
    first = np.arange(n) == 0
    return pa.table({"block": part.column("block"), "part": part.column("part"), "pairs": part.column("pairs"),
                     "totals": pa.array(found, pa.binary()), "n_keys": pa.array([len(k) for k in keys], pa.int64()),
                     "words": pa.array(first * np.count_nonzero(totals)), "tokens": pa.array(first * totals.sum())})


def _spread_counts(tokens: np.ndarray, answers: pa.Table, pairs: bool) -> np.ndarray:
    """Each token's total, from a block's answers in the order of its distinct keys."""
    rows = sorted((r for r in answers.to_pylist() if r["pairs"] == pairs), key=lambda r: r["part"])
    totals = [np.frombuffer(r["totals"], f"u{len(r['totals']) // r['n_keys']}").astype(np.int64) for r in rows]
    return np.concatenate(totals)[np.unique(tokens, return_inverse=True)[1]]


def _statistics(block: pa.Table, answers: pa.Table) -> pa.Table:
    """Per text what its score needs once weights and totals are known; and what the weights are fitted on.

    A row without a text (null ``row``) has, by bucket of the context, how
    many training words have which likelihood ratio when left out of the counts.
    """
    tokens, at = _tokens(block.column("text"))
    trained = np.repeat(~block.column("held_out").to_numpy(), np.diff(at))
    word, pair = _spread_counts(tokens, answers, False), _spread_counts(_pairs(tokens), answers, True)
    end = word[at[1] - 1]
    context = np.concatenate([[end], word[:-1]])
    bucket = np.minimum(np.log2(np.maximum(context, 1)).astype(np.uint8) + (context > 0), BUCKETS - 1).astype(np.uint8)
    ratio = (pair / np.maximum(context, 1) / (word + SMOOTHING)).astype(np.float32)
    known, logs = np.add.reduceat(word > 0, at[:-1], dtype=np.int64), np.add.reduceat(np.log10(word + SMOOTHING), at[:-1])
    left_out = (pair[trained] - 1) / np.maximum(context[trained] - 1, 1) / (word[trained] - 1 + SMOOTHING)
    step = np.full(len(left_out), LOWEST * STEPS)
    some = left_out > 0
    step[some] = np.maximum(np.round(np.log2(left_out[some]) * STEPS), LOWEST * STEPS + 1)
    code, n = np.unique(bucket[trained].astype(np.int64) << 32 | (step - LOWEST * STEPS), return_counts=True)
    cuts = list(zip(at[:-1].tolist(), at[1:].tolist()))
    empty = [None]
    return pa.table({
        "doc_id": pa.array(block.column("doc_id").to_pylist() + empty, block.column("doc_id").type),
        "held_out": pa.array(block.column("held_out").to_pylist() + empty, pa.bool_()),
        "n_tokens": pa.array(np.diff(at).tolist() + empty, pa.int64()), "n_known": pa.array(known.tolist() + empty, pa.int64()),
        "logs": pa.array(logs.tolist() + empty, pa.float64()),
        "buckets": pa.array([bucket[a:b].tobytes() for a, b in cuts] + empty, pa.binary()),
        "ratios": pa.array([ratio[a:b].tobytes() for a, b in cuts] + empty, pa.binary()),
        "fit": pa.array([None] * len(cuts) + [[{"code": c, "n": k} for c, k in zip(code.tolist(), n.tolist())]],
                        pa.list_(pa.struct([("code", pa.int64()), ("n", pa.int64())])))})


def fitted_weights(code: np.ndarray, n: np.ndarray, scale: float) -> np.ndarray:
    """The weight of the pair estimate by bucket of the context, by expectation-maximisation.

    ``scale`` turns the counted ratios into likelihood ratios of the two estimates.
    """
    bucket, step = code >> 32, (code & 0xFFFFFFFF) + LOWEST * STEPS
    ratio = np.where(step == LOWEST * STEPS, 0.0, 2.0 ** (step / STEPS) * scale)
    weights = np.full(BUCKETS, 0.5)
    total = np.bincount(bucket, n, BUCKETS)
    for _ in range(200):
        own = weights[bucket]
        share = np.bincount(bucket, n * own * ratio / (own * ratio + 1 - own), BUCKETS)
        new = np.where(total > 0, np.clip(share / np.maximum(total, 1), 1e-6, 1 - 1e-6), 0.0)
        done = abs(new - weights).max() < 1e-7
        weights = new
        if done:
            break
    weights[0] = 0.0  # a context never seen tells nothing
    return weights


def scored(docs: DataFrame) -> DataFrame:
    """Score ``docs(doc_id, text, held_out)`` by a model of the texts that are not held out.

    Returns one row per row: ``doc_id``, ``held_out``, ``n_tokens`` (words and
    the end), ``n_known`` (those in training texts), ``train_tokens``,
    ``base_score`` (log10 probability by smoothed word shares alone) and
    ``score`` (by the interpolated model). A null text is an empty one: only
    its end is scored. Without training texts both scores use smoothing alone.
    """
    chars = docs.agg(F.sum(F.length("text"))).first()[0] or 0
    parts = int(chars // BLOCK_CHARS) + 1
    id_type = dict(docs.dtypes)["doc_id"]
    blocks = docs.select("doc_id", "text", "held_out", F.pmod(F.xxhash64("doc_id", "text"), F.lit(parts)).alias("block"))
    asked = blocks.groupBy("block").applyInArrow(
        _requests(parts), "part long, block long, pairs boolean, keys binary, counts binary")
    answers = stored(asked.groupBy("part", "pairs").applyInArrow(
        _totals, "block long, part long, pairs boolean, totals binary, n_keys long, words long, tokens long"), "ngram-totals")
    size = answers.where("not pairs").agg(F.sum("words"), F.sum("tokens")).first()
    words, tokens = size[0] or 0, size[1] or 0
    rows = stored(blocks.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(
        _statistics, f"doc_id {id_type}, held_out boolean, n_tokens long, n_known long, logs double, buckets binary, "
                     "ratios binary, fit array<struct<code:long,n:long>>"), "ngram-statistics")
    mass = tokens + SMOOTHING * (words + 1)
    # at most BUCKETS times the number of steps
    fit = rows.where("fit is not null").select(F.explode("fit").alias("f")).groupBy("f.code").agg(F.sum("f.n").alias("n")).toArrow()
    weights = fitted_weights(fit["code"].to_numpy(), fit["n"].to_numpy(), mass)

    def gains(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            gain = []
            for buckets, ratios in zip(batch.column("buckets").to_pylist(), batch.column("ratios").to_pylist()):
                own = weights[np.frombuffer(buckets, np.uint8)]
                gain.append(float(np.log10(1 - own + own * mass * np.frombuffer(ratios, np.float32)).sum()))
            yield pa.RecordBatch.from_arrays([*batch.columns[:5], pa.array(gain, pa.float64())],
                                             names=[*batch.schema.names[:5], "gain"])

    base = F.col("logs") - F.col("n_tokens") * float(np.log10(mass))
    return (rows.where("fit is null").drop("fit")
            .mapInArrow(gains, f"doc_id {id_type}, held_out boolean, n_tokens long, n_known long, logs double, gain double")
            .select("doc_id", "held_out", "n_tokens", "n_known", F.lit(tokens).cast("long").alias("train_tokens"),
                    base.alias("base_score"), (base + F.col("gain")).alias("score")))


def scored_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document; every tenth by the checksum of its id is held out from the model."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 10 == 0, F.lit(False))
    return scored(read_table(spark, folder, "documents").select("doc_id", "text", held_out.alias("held_out")))
