"""Packing tokenized documents into training windows by multiway differencing.

Documents are cut into full windows and a remainder. The remainders of a pool are divided
among its windows by Karmarkar-Karp differencing: the two partial partitions with the
largest imbalance are merged so that the fullest windows of one meet the emptiest of the
other, until one partition is left. If a window then exceeds the capacity, the pool gets one
more window and is divided again. The last documents of a pool are cut into small pieces,
which the differencing uses to even out the rest.
"""

from __future__ import annotations

import base64
import heapq
import json
import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from burstscope.config import ship_package

_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
PIECES = "id {id}, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
#: From this share of a pool on, documents are cut into pieces of so many tokens, which level the windows.
_GRAINS = ((15 / 16, 32), (127 / 128, 4))
#: Tokens left free in each window, so that near-equal windows stay within the capacity.
_SPARE = 2
_encoders: dict[str, _Encoder] = {}


def read_byte_bpe(path: str) -> dict:
    """Ranks of the byte strings and special tokens of a byte-level BPE vocabulary in JSON.

    Such vocabularies number their tokens in the order of their merges, so a token's id is
    its rank. Bytes that are not printable are written as characters from U+0100 on.
    """
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte_of = {chr(b): b for b in plain} | {chr(256 + n): b for n, b in enumerate(sorted({*range(256)} - {*plain}))}
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    ranks = {
        base64.b64encode(bytes(byte_of[c] for c in token)).decode(): rank
        for token, rank in spec["model"]["vocab"].items()
        if token not in special
    }
    return {"ranks": ranks, "special": special, "spec": json.dumps(spec)}


class _Encoder:
    """Token ids of texts by ``tiktoken``, and by the slower ``tokenizers`` where it gives up.

    Its pattern matcher runs out of stack on white space of about a million characters.
    """

    def __init__(self, name: str, vocabulary: dict) -> None:
        ranks = {base64.b64decode(token): rank for token, rank in vocabulary["ranks"].items()}
        self.fast = tiktoken.Encoding(name, pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens=vocabulary["special"])
        self.spec = vocabulary["spec"]

    def encode(self, text: str) -> list[int]:
        try:
            return self.fast.encode(text, allowed_special="all")
        except ValueError:
            return Tokenizer.from_str(self.spec).encode(text, add_special_tokens=False).ids


def _encoder(name: str, vocabulary: dict) -> _Encoder:
    if name not in _encoders:
        _encoders[name] = _Encoder(name, vocabulary)
    return _encoders[name]


def difference(sizes: np.ndarray, windows: int) -> np.ndarray:
    """Window of each size, by Karmarkar-Karp differencing into ``windows`` near-equal sums."""
    heap = []
    for node, size in enumerate(sizes):
        sums = np.zeros(windows, np.int64)
        sums[0] = size
        heap.append((-int(size), node, sums))
    heapq.heapify(heap)
    merges = []
    while len(heap) > 1:
        _, a, high = heapq.heappop(heap)
        _, b, low = heapq.heappop(heap)
        sums = high + low[::-1]
        order = np.argsort(-sums, kind="stable")
        sums = sums[order] - sums[order[-1]]
        node = len(sizes) + len(merges)
        merges.append((node, a, b, order))
        heapq.heappush(heap, (-int(sums[0]), node, sums))
    # Undo the merges from the last one on: each place of a partition leads to a final window.
    window = {len(sizes) + len(merges) - 1: np.arange(windows)}
    for node, a, b, order in reversed(merges):
        final = np.empty(windows, np.int64)
        final[order] = window.pop(node)
        window[a], window[b] = final, final[::-1]
    return np.array([window[n][0] for n in range(len(sizes))], np.int64)


class _Packer:
    """Packs the documents of one partition as they come, holding one pool of remainders."""

    def __init__(self, capacity: int, pool_windows: int, first_sequence: int) -> None:
        self.capacity, self.next = capacity, first_sequence
        self.target = pool_windows * max(capacity - _SPARE, 1)
        self.pool: list[tuple] = []
        self.held = 0
        self.out: list[tuple] = []

    def add(self, key: object, ids: np.ndarray) -> None:
        whole = len(ids) // self.capacity * self.capacity
        for start in range(0, whole, self.capacity):
            self._emit((key, start, ids[start : start + self.capacity], len(ids)), self.next, 0)
            self.next += 1
        start = whole
        while start < len(ids):
            size = min(len(ids) - start, self.target - self.held)
            for share, grain in _GRAINS:
                if self.held >= share * self.target:
                    size = min(size, grain)
            self.pool.append((key, start, ids[start : start + size], len(ids)))
            self.held += size
            start += size
            if self.held == self.target:
                self.flush()

    def _emit(self, piece: tuple, sequence: int, offset: int) -> None:
        key, start, ids, total = piece
        self.out.append((key, start, len(ids), ids.tobytes(), total, sequence, offset))

    def flush(self) -> None:
        if not self.pool:
            return
        sizes = np.array([len(piece[2]) for piece in self.pool])
        windows = -(-self.held // self.capacity)
        while True:
            window = difference(sizes, windows)
            if np.bincount(window, sizes).max() <= self.capacity:
                break
            windows += 1
        offsets = np.zeros(windows, np.int64)
        used, window = np.unique(window, return_inverse=True)
        for piece, at in zip(self.pool, window):
            self._emit(piece, self.next + int(at), int(offsets[at]))
            offsets[at] += len(piece[2])
        self.next += len(used)
        self.pool, self.held = [], 0


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    capacity: int = 2048,
    end_id: int = 1,
    pool_windows: int = 128,
) -> DataFrame:
    """Cut and pack every document's tokens, each followed by ``end_id``, into windows.

    Returns one row per piece: ``id``, ``start`` (tokens of the document before it),
    ``length``, ``ids`` (32-bit little-endian), ``doc_tokens`` (of the whole document),
    ``sequence_id`` and ``offset`` in the window. A null or empty text is the end token
    alone. Each partition is packed on its own as it streams by, so nothing is shuffled and
    a task holds one pool of ``pool_windows`` windows; only its last pool can leave up to a
    window of padding.
    """
    ship_package(docs.sparkSession)
    vocabulary = docs.sparkSession.sparkContext.broadcast(read_byte_bpe(tokenizer_path))
    name = os.path.basename(tokenizer_path)

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = _encoder(name, vocabulary.value)
        packer = _Packer(capacity, pool_windows, TaskContext.get().partitionId() << 33)
        columns = [field.split()[0] for field in PIECES.split(", ")]

        def packed() -> pd.DataFrame:
            rows, packer.out = packer.out, []
            return pd.DataFrame(rows, columns=columns)

        for batch in batches:
            for key, text in zip(batch.id, batch.text):
                ids = encoder.encode(text) if text else []
                ids.append(end_id)
                packer.add(key, np.array(ids, "<u4"))
                if len(packer.out) >= 2_000:
                    yield packed()
        packer.flush()
        if packer.out:
            yield packed()

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return rows.mapInPandas(pack, PIECES.format(id=rows.schema["id"].dataType.simpleString()))
