"""Byte-level byte-pair encoding with a rank queue, and decoding.

Merges are taken from a queue with one bucket per merge rank. Bitmaps in two
levels tell which buckets hold anything, so the next rank is found by looking
for the first set bit. A bucket holds positions in the linked list of parts;
an entry whose parts have merged since is skipped. A pre-token of ``n`` bytes
takes time in proportion to ``n``, however long it is.
"""

from __future__ import annotations

import base64
import hashlib
import os
import struct
from collections.abc import Iterator
from functools import lru_cache
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession

from encore.sources.tables import read_table

#: How a text is split before merging.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
RANKS_FILE = "byte_bpe_50k.tiktoken"
#: Encoded pre-tokens that a Python worker remembers, and the most characters one of them may have.
REMEMBERED = 2_000_000
REMEMBERED_LENGTH = 64
#: Ranks per bitmap of the lower level.
SPAN_BITS = 8
SPAN = 1 << SPAN_BITS


def encode_piece(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """The token ids of one pre-token.

    The queue is written out in the loop, which runs for every new pre-token:
    ``upper`` has a bit for each span of ranks in use, ``lower`` one for each
    rank, and ``buckets`` a rank's positions, smallest first.
    """
    rank_of = ranks.get
    n = len(piece)
    after = list(range(1, n + 1))  # where the part that begins here ends; 0: no part begins here
    before = list(range(-1, n - 1))
    upper, lower, buckets = 0, {}, {}
    fresh = [(rank, i) for i in range(n - 1) if (rank := rank_of(piece[i: i + 2])) is not None]
    while True:
        for rank, i in fresh:
            if rank in buckets:
                heappush(buckets[rank], i)
                continue
            buckets[rank] = [i]
            high = rank >> SPAN_BITS
            lower[high] = lower.get(high, 0) | 1 << (rank & SPAN - 1)
            upper |= 1 << high
        if not upper:
            break
        high = (upper & -upper).bit_length() - 1
        bits = lower[high]
        rank = (high << SPAN_BITS) + (bits & -bits).bit_length() - 1
        bucket = buckets[rank]
        if len(bucket) > 1:
            i = heappop(bucket)
        else:
            i = bucket[0]
            del buckets[rank]
            lower[high] = bits = bits & bits - 1
            if not bits:
                upper &= upper - 1
        fresh = []
        middle = after[i]
        if not middle or middle == n:
            continue
        end = after[middle]
        if rank_of(piece[i:end]) != rank:
            continue  # the parts here have changed since
        after[i], after[middle] = end, 0
        if end < n:
            before[end] = i
            if (rank := rank_of(piece[i: after[end]])) is not None:
                fresh.append((rank, i))
        left = before[i]
        if left >= 0 and (rank := rank_of(piece[left:end])) is not None:
            fresh.append((rank, left))
    ids, i = [], 0
    while i < n:
        ids.append(ranks[piece[i: after[i]]])
        i = after[i]
    return ids


class Encoder(dict):
    """Pre-token to its ids as little-endian 32-bit integers, remembered in bounded memory."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        super().__init__()
        self.ranks = ranks
        self.tokens = np.empty(max(ranks.values(), default=0) + 1, object)
        for token, rank in ranks.items():
            self.tokens[rank] = token
        self._split = regex.compile(SPLIT).findall

    def __missing__(self, piece: str) -> bytes:
        data = piece.encode("utf-8")
        known = self.ranks.get(data)
        ids = encode_piece(data, self.ranks) if known is None else [known]
        ids = struct.pack(f"<{len(ids)}I", *ids)
        if len(piece) <= REMEMBERED_LENGTH:  # longer ones rarely return and would fill the memory
            if len(self) >= REMEMBERED:
                self.clear()
            self[piece] = ids
        return ids

    def encode(self, text: str) -> bytes:
        """Ids of a text, four bytes each."""
        return b"".join(map(self.__getitem__, self._split(text)))

    def decode(self, ids: bytes) -> bytes:
        """The bytes that ids from ``encode`` stand for."""
        return b"".join(self.tokens[np.frombuffer(ids, "<u4")])


def read_ranks(spark: SparkSession, path: str) -> bytes:
    """A rank file's content (about 1 MB: one line per token of a vocabulary)."""
    return bytes(spark.read.format("binaryFile").load(path).select("content").first()[0])


def parse_ranks(content: bytes) -> dict[bytes, int]:
    """Lines of a base64 token and its rank."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, content.splitlines()) if rank}


@lru_cache(maxsize=1)
def _encoder(content: bytes) -> Encoder:
    """One encoder per Python worker, kept between tasks."""
    return Encoder(parse_ranks(content))


def encode_texts(docs: DataFrame, ranks: bytes) -> DataFrame:
    """``docs(doc_id, text)`` with the ids of each text and what they decode to.

    Returns ``doc_id``, ``n_tokens``, ``ids`` and ``decoded`` (binary; ids are
    little-endian unsigned 32-bit integers). A null text is an empty one and
    has no tokens.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(shared.value)
        for batch in batches:
            for k in range(0, len(batch), 500):
                part = batch.slice(k, 500)
                ids = [encoder.encode(t or "") for t in part.column("text").to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array([len(i) // 4 for i in ids], pa.int64()),
                     pa.array(ids, pa.binary()), pa.array(map(encoder.decode, ids), pa.binary())],
                    names=["doc_id", "n_tokens", "ids", "decoded"])

    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id long, n_tokens long, ids binary, decoded binary")


def encoded_documents(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode every document and decode it again: token count and digests of the ids and of the decoded bytes.

    ``tokenizer_dir`` holds the rank file; it defaults to ``$TOKENIZER_DIR``.
    """
    ranks = read_ranks(spark, os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANKS_FILE))
    out = encode_texts(read_table(spark, folder, "documents"), ranks)
    return out.selectExpr("doc_id", "n_tokens", "sha2(ids, 256) AS ids_sha256", "sha2(decoded, 256) AS decoded_sha256")
