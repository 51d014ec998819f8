"""Byte-level BPE encoding and decoding with a rank-ordered merge queue."""

from __future__ import annotations

import base64
import hashlib
import os
from array import array
from collections.abc import Iterator
from heapq import heappop, heappush
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scorecraft.llm.tables import read_documents
from scorecraft.llm.text_arrays import slices

# The split pattern the rank files were made with.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# An encoder holds so many finished words at most and forgets those not seen for longest; this bounds memory and
# changes no result.
REMEMBERED_WORDS = 900_000

DECODED_TOKENS = 200_000

_BLOCK_BITS = 8  # a block of the merge queue's bitmap covers 256 ranks
_IN_BLOCK = (1 << _BLOCK_BITS) - 1


class Encoder(dict):
    """Token ids by word, as the bytes of 4-byte numbers: a word is merged when first asked for and remembered."""

    def __init__(self, ranks: dict[bytes, int]):
        super().__init__()
        self.older: dict[str, bytes] = {}
        self.ranks = ranks
        self.blocks = [0] * ((max(ranks.values(), default=0) >> _BLOCK_BITS) + 1)
        self.split = regex.compile(SPLIT_PATTERN)

    def __missing__(self, word: str) -> bytes:
        ids = self.older.get(word)
        if ids is None:
            piece = word.encode()
            whole = self.ranks.get(piece)
            ids = array("i", self.merge(piece) if whole is None else (whole,)).tobytes()
        self[word] = ids
        return ids

    def forget(self) -> None:
        """Once half of the words that may be held are new, drop those that were not asked for since the last time."""
        if len(self) > REMEMBERED_WORDS // 2:
            self.older = dict(self)
            self.clear()

    def merge(self, piece: bytes) -> list[int]:
        """Merge neighbours, lowest rank first and leftmost first; tokens form a linked list over their first bytes.

        ``waiting`` holds, for each merge rank, a heap of positions.  Two levels of
        bitmaps mark the ranks that have one: a bit of ``top`` stands for a block of
        ranks, a bit of the block for one rank.  The first set bit of each level gives
        the lowest rank without a search.  The queue is written out here because
        calls to it would take most of the time.
        """
        size, rank_of, blocks = len(piece), self.ranks.get, self.blocks
        after = list(range(1, size + 2))
        before = list(range(-1, size))
        # Rank of each token merged with the next one; a queue entry of another rank is stale.
        pending = [rank_of(piece[at : at + 2]) for at in range(size - 1)]
        pending.append(None)
        waiting: dict[int, list[int]] = {}
        top = 0
        for at, rank in enumerate(pending):
            if rank is None:
                continue
            if rank in waiting:
                waiting[rank].append(at)  # ascending positions are a heap
            else:
                waiting[rank] = [at]
                top |= 1 << (rank >> _BLOCK_BITS)
                blocks[rank >> _BLOCK_BITS] |= 1 << (rank & _IN_BLOCK)
        while top:
            block = (top & -top).bit_length() - 1
            bits = blocks[block]
            rank = (block << _BLOCK_BITS) + (bits & -bits).bit_length() - 1
            positions = waiting[rank]
            if len(positions) > 1:
                at = heappop(positions)
            else:
                at = positions[0]
                del waiting[rank]
                blocks[block] = bits = bits & (bits - 1)
                if not bits:
                    top &= top - 1
            if pending[at] != rank:
                continue
            gone = after[at]
            after[at] = end = after[gone]
            pending[gone] = pending[at] = None
            if end < size:
                before[end] = at
            for left, stop in ((before[at], end), (at, after[end] if end < size else 0)):
                if left < 0 or not stop:
                    continue
                joined = pending[left] = rank_of(piece[left:stop])
                if joined is None:
                    continue
                if joined in waiting:
                    heappush(waiting[joined], left)
                else:
                    waiting[joined] = [left]
                    top |= 1 << (joined >> _BLOCK_BITS)
                    blocks[joined >> _BLOCK_BITS] |= 1 << (joined & _IN_BLOCK)
        ids, at = [], 0
        while at < size:
            ids.append(self.ranks[piece[at : after[at]]])
            at = after[at]
        return ids

    def encode(self, text: str | None) -> bytes:
        return b"".join(map(self.__getitem__, self.split.findall(text or "")))


class SharedRanks(NamedTuple):
    """A rank table that all executors can read, and a digest to tell it from others."""

    digest: str
    table: Broadcast


_ENCODERS: dict[str, Encoder] = {}


def _encoder(ranks: SharedRanks) -> Encoder:
    """This worker process's encoder, kept from task to task with the words it has merged."""
    if ranks.digest not in _ENCODERS:
        _ENCODERS.clear()
        _ENCODERS[ranks.digest] = Encoder(ranks.table.value)
    return _ENCODERS[ranks.digest]


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes to rank from a file of base64 tokens and ranks."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines) if token}


def _id_lists(texts: pa.Array, encoder: Encoder) -> pa.Array:
    parts = []
    for start, stop in slices(texts):
        flat, ends = [], [0]
        for text in texts[start:stop].to_pylist():
            flat.append(encoder.encode(text))
            ends.append(ends[-1] + len(flat[-1]) // 4)
            encoder.forget()
        ids = np.frombuffer(b"".join(flat), np.int32)
        parts.append(pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids)))
    return pa.concat_arrays(parts) if parts else pa.array([], pa.list_(pa.int32()))


def encode(text: Column, ranks: SharedRanks) -> Column:
    """Token ids (array<int>) of a text column; a null or empty text has none.

    Each match of the split pattern is merged by itself, so a text of any length
    needs memory for its longest word only; special tokens are plain text.
    """

    @F.arrow_udf("array<int>")
    def ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = _encoder(ranks)
        for batch in batches:
            yield _id_lists(batch, encoder)

    return ids(text)


def decode(ids: Column, ranks: SharedRanks) -> Column:
    """Bytes that a column of token ids stands for; null or no ids give no bytes."""

    @F.arrow_udf("binary")
    def texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        by_id = sorted((rank, token) for token, rank in ranks.table.value.items())
        size = np.zeros(by_id[-1][0] + 1 if by_id else 1, np.int64)
        size[[rank for rank, _ in by_id]] = [len(token) for _, token in by_id]
        first = np.cumsum(size) - size
        blob = np.frombuffer(b"".join(token for _, token in by_id), np.uint8)
        for batch in batches:
            parts = []
            ends = np.cumsum(pc.fill_null(pc.list_value_length(batch), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
            start = 0
            while start < len(batch):  # rows of some hundred thousand tokens at once
                done = ends[start - 1] if start else 0
                stop = max(start + 1, int(np.searchsorted(ends, done + DECODED_TOKENS, "right")))
                own = batch[start:stop].flatten().to_numpy(zero_copy_only=False)
                lengths = size[own]
                after = np.concatenate([[0], np.cumsum(lengths)])
                data = blob[np.repeat(first[own] - after[:-1], lengths) + np.arange(after[-1])]
                offsets = after[np.concatenate([[0], ends[start:stop] - done])]
                parts.append(pa.LargeBinaryArray.from_buffers(
                    pa.large_binary(), stop - start, [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
                ).cast(pa.binary()))
                start = stop
            yield pa.concat_arrays(parts) if parts else pa.array([], pa.binary())

    return texts(ids)


def shared_ranks(spark: SparkSession, path: str | None = None) -> SharedRanks:
    """The rank table for all executors: its size is that of the vocabulary.  ``path`` defaults to the
    many-language rank file in the folder that TOKENIZER_DIR names."""
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    table = read_ranks(path)
    digest = hashlib.sha256(repr(sorted(table.items())).encode()).hexdigest()
    return SharedRanks(digest, spark.sparkContext.broadcast(table))


def encode_documents(documents: DataFrame, ranks: SharedRanks) -> DataFrame:
    """``documents`` with ``token_ids``; all rows and other columns stay, a column of that name is replaced."""
    return documents.withColumn("token_ids", encode(F.col("text"), ranks))


def document_token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Token count of every document, with digests of its ids and of the bytes they decode to."""
    ranks = shared_ranks(spark)
    encoded = encode_documents(read_documents(spark, folder).select("doc_id", "text"), ranks)
    return encoded.withColumn("decoded", decode(F.col("token_ids"), ranks)).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
