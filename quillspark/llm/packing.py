"""Best-fit packing of tokenized documents into sequences of fixed length.

A document longer than a sequence is cut into full pieces, with the shorter
piece first. Pieces and gaps are then matched in rounds, longest pieces first.
In a round, all pieces of one length look for the smallest gap that holds them;
the piece with rank ``r`` among its equals gets the ``r``-th such gap, so no two
claim the same one, and the gaps shrink before the next round.

Pieces of equal length are interchangeable, and so are gaps of equal size. A
round therefore needs only how many there are of each (at most one count per
possible length), whatever the number of documents. Ranks and places are worked
out by Spark for every piece.
"""

from __future__ import annotations

import base64
import functools
import json
import os
import zlib
from bisect import bisect_left, insort

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window as W
from tokenizers import Tokenizer

from .storage import written

RANK_BITS = 44
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_loaded: dict[str, tiktoken.Encoding] = {}


def load_tokenizer(path: str) -> tiktoken.Encoding:
    """The byte-level tokenizer in ``path``: a ``.json`` file of the tokenizers
    library, whose ids it gives, with the same ranks in ``.tiktoken`` beside it."""
    if path not in _loaded:
        with open(path, encoding="utf-8") as file:
            special = {t["content"]: t["id"] for t in json.load(file)["added_tokens"]}
        with open(os.path.splitext(path)[0] + ".tiktoken", "rb") as file:
            ranks = {base64.b64decode(word): int(rank) for word, rank in map(bytes.split, file)}
        _loaded[path] = tiktoken.Encoding(path, pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)
    return _loaded[path]


_whole_text_tokenizer = functools.cache(Tokenizer.from_file)


def token_ids(path: str, text: str) -> np.ndarray:
    """The text's ids. The fast library gives up on about a million blanks in a row;
    such a text goes to the tokenizers library, which reads the same file."""
    try:
        return load_tokenizer(path).encode_to_numpy(text, allowed_special="all")
    except ValueError:
        return np.array(_whole_text_tokenizer(path).encode(text, add_special_tokens=False).ids, dtype=np.uint32)


def cut(length: int, capacity: int) -> list[tuple[int, int]]:
    """``(start, length)`` of a document's pieces; only the first may be short."""
    first = (length - 1) % capacity + 1
    return [(0, first)] + [(s, capacity) for s in range(first, length, capacity)]


def _tokenized(path: str, capacity: int, end_id: int, id_col: str):
    def run(batches):
        for batch in batches:
            rows = []
            for n, text in enumerate(batch.column(1).to_pylist()):
                ids = np.append(token_ids(path, text or ""), end_id).astype("<u4")
                rows += [(n, i, s, size, zlib.crc32(ids[s : s + size].tobytes())) for i, (s, size) in enumerate(cut(len(ids), capacity))]
            table = np.array(rows, dtype=np.int64).reshape(-1, 5)
            yield pa.record_batch(
                [batch.column(0).take(pa.array(table[:, 0])), pa.array(table[:, 1].astype(np.int32)), *(pa.array(table[:, c]) for c in (2, 3, 4))],
                names=[id_col, "piece", "start", "length", "ids_crc32"])

    return run


def match(counts: dict[int, int], capacity: int) -> np.ndarray:
    """Where the pieces of each length go, given how many there are of each.

    Rows ``(length, first rank, first sequence, offset)``: from that rank on,
    pieces of that length go to consecutive sequences at that offset.
    """
    gaps: dict[int, list[tuple[int, int]]] = {}
    sizes: list[int] = []
    rows, opened = [], 0
    for length in sorted(counts, reverse=True):
        left, rank = counts[length], 0
        while left:
            at = bisect_left(sizes, length)
            if at < len(sizes):
                size = sizes[at]
                first, many = gaps[size].pop()
                if not gaps[size]:
                    del gaps[size], sizes[at]
            else:
                size, first, many = capacity, opened, -(-left // (capacity // length))
                opened += many
            # As long as another piece fits, the gap just filled is the smallest again.
            each = size // length
            full = min(many, left // each)
            groups = [(first, full, each)]
            if full < many:
                groups += [(first + full, 1, left - full * each), (first + full + 1, many - full - 1, 0)]
            for start, number, pieces in groups:
                if not number:
                    continue
                for k in range(pieces):
                    rows.append((length, rank, start, capacity - size + k * length))
                    rank += number
                left -= number * pieces
                rest = size - pieces * length
                if rest:
                    if rest not in gaps:
                        gaps[rest] = []
                        insort(sizes, rest)
                    gaps[rest].append((start, number))
    return np.array(rows, dtype=np.int64).reshape(-1, 4)


def _placed(plan: np.ndarray):
    keys = plan[:, 0] << RANK_BITS | plan[:, 1]
    order = np.argsort(keys)
    plan, keys = plan[order], keys[order]

    def run(batches):
        for batch in batches:
            length, rank = batch.column("length").to_numpy(), batch.column("rank").to_numpy()
            row = plan[np.searchsorted(keys, length << RANK_BITS | rank, side="right") - 1] if len(length) else plan[:0]
            yield pa.record_batch([*batch.columns[:-1], pa.array(row[:, 2] + rank - row[:, 1]), pa.array(row[:, 3])],
                                  names=[*batch.schema.names[:-1], "sequence_id", "offset"])

    return run


def pack(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text", capacity: int = 2048,
         end_id: int = 0, buckets: int = 128) -> DataFrame:
    """One row per piece: ``(id_col, piece, start, length, ids_crc32, sequence_id, offset)``.

    Every document ends with ``end_id``, so a null or empty text is one piece of
    one token. Pieces fill their sequences from 0 without gaps. Rows that repeat
    an id are packed each for itself; other columns are ignored.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    pieces = written(docs.select(id_col, text_col).mapInArrow(
        _tokenized(tokenizer_path, capacity, end_id, id_col),
        f"{id_col} {kind}, piece int, start long, length long, ids_crc32 long"), "pieces")
    # Ranks within a length are counted in buckets, as one length may be very common.
    keyed = pieces.withColumn("bucket", F.pmod(F.xxhash64(id_col, "piece", "ids_crc32"), F.lit(buckets)))
    sizes = written(keyed.groupBy("length", "bucket").count(), "piece-counts")
    before = sizes.select("length", "bucket", (F.sum("count").over(W.partitionBy("length").orderBy("bucket")) - F.col("count")).alias("before"))
    counts = {r.length: r.n for r in sizes.groupBy("length").agg(F.sum("count").alias("n")).collect()}
    place = F.row_number().over(W.partitionBy("length", "bucket").orderBy(id_col, "piece", "start", "ids_crc32"))
    ranked = keyed.withColumn("place", place).join(before, ["length", "bucket"]).select(
        id_col, "piece", "start", "length", "ids_crc32", (F.col("before") + F.col("place") - 1).alias("rank"))
    return ranked.mapInArrow(_placed(match(counts, capacity)),
                             f"{id_col} {kind}, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long")
