"""Removal of byte strings that occur more than once in a corpus.

A byte goes when a string of ``length`` bytes covers it that also starts
somewhere else. Sorting every suffix would write many times the corpus to disk.
Here a sample of suffixes is sorted, and the rest follows from it:

1. Every string of ``length`` bytes has an anchor, the position in it whose next
   ``GRAM`` bytes have the smallest hash. Equal strings have equal anchors, and
   neighbouring strings mostly share theirs, so one row stands for a *block* of
   about fifty strings.
2. Blocks are sorted by anchor, then by content. A block equal to its neighbour
   is repeated as a whole. Only blocks whose anchor recurs with other content
   around it are taken apart.
3. The strings of those blocks are sorted in turn, and neighbours compared.

Both sorts are Spark's own, which spill to disk; the passes over sorted rows
look at one row before and after, however many rows are equal. In a text that
repeats itself, equal blocks that overlap are kept as one stretch, and no pass
holds more than ``HELD`` blocks, places or strings at once.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .storage import written

GRAM = 100
HELD = 200_000
TEXT_KEY = ["row", "text_hash"]
PLACE_BITS = 20
SEGMENT = 1 << (PLACE_BITS - 1)
BASE = 0x9E3779B97F4A7C15
_powers = np.ones((2, 1), dtype=np.uint64)


def _mix(value: np.ndarray) -> np.ndarray:
    value = (value ^ (value >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return value ^ (value >> np.uint64(29))


class ByteHashes:
    """Hashes of any stretch of some bytes, from running sums."""

    def __init__(self, data: np.ndarray):
        global _powers
        if _powers.shape[1] < len(data) + 1:
            steps = np.ones((2, 2 * len(data) + 1), dtype=np.uint64)
            steps[:, 1:] = np.array([[BASE], [pow(BASE, -1, 1 << 64)]], dtype=np.uint64)
            _powers = np.cumprod(steps, axis=1, dtype=np.uint64)
        self.sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * _powers[0, : len(data)], out=self.sums[1:])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return _mix((self.sums[end] - self.sums[start]) * _powers[1, start])


def _smallest_in_window(values: np.ndarray, width: int) -> np.ndarray:
    count = len(values) - width + 1
    rows = np.pad(values, (0, -len(values) % width), constant_values=np.uint64(2**64 - 1)).reshape(-1, width)
    ahead = np.minimum.accumulate(rows, axis=1).ravel()
    behind = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[:count], ahead[width - 1 : width - 1 + count])


def blocks_of(data: np.ndarray, length: int):
    """Yields rows ``(anchor hash, content hash, first start, number of strings)``, some of the text at a time."""
    gram = min(GRAM, length)
    for at in range(0, max(len(data) - length + 1, 0), SEGMENT):
        part = data[at : at + SEGMENT + length - 1]
        hashes = ByteHashes(part)
        starts = np.arange(len(part) - gram + 1)
        grams = hashes.of(starts, starts + gram)
        # The place in the low bits makes the first of equal grams the anchor.
        ranked = grams >> np.uint64(PLACE_BITS) << np.uint64(PLACE_BITS) | starts.astype(np.uint64)
        anchors = _smallest_in_window(ranked, length - gram + 1) & np.uint64((1 << PLACE_BITS) - 1)
        first = np.flatnonzero(np.r_[True, anchors[1:] != anchors[:-1]])
        width = np.diff(np.r_[first, len(anchors)])
        content = hashes.of(first, first + width + length - 1) + width.astype(np.uint64)
        yield np.stack([grams[anchors[first].astype(np.int64)], content, (first + at).astype(np.uint64), width.astype(np.uint64)]).view(np.int64)


def _bytes(text: str | None) -> np.ndarray:
    return np.frombuffer((text or "").encode("utf-8"), dtype=np.uint8)


def _keyed(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``(id_col, text, row, text_hash)``. The last two name a text: rows that share both are alike, and so is what they lose."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    whole_number = docs.schema[id_col].dataType.simpleString() in ("bigint", "int")
    row = F.coalesce(F.col(id_col).cast("long"), F.lit(0)) if whole_number else F.xxhash64(id_col)
    return docs.select(id_col, text.alias("text"), row.alias("row"), F.shiftrightunsigned(F.xxhash64(text), 33).alias("text_hash"))


def _packed_texts(texts: DataFrame) -> DataFrame:
    """The same rows with ``packed``, the text compressed for the way through a shuffle, in place of ``text``."""

    def run(batches):
        codec = zstandard.ZstdCompressor(level=3)
        for batch in batches:
            packed = pa.array([codec.compress(t.encode("utf-8")) for t in batch.column("text").to_pylist()], pa.binary())
            yield batch.set_column(batch.schema.get_field_index("text"), "packed", packed)

    schema = ", ".join("packed binary" if f.name == "text" else f"`{f.name}` {f.dataType.simpleString()}" for f in texts.schema)
    return texts.mapInArrow(run, schema)


def _unpacked(packed: bytes) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(packed), dtype=np.uint8)


def _batch(columns, names: list[str]) -> pa.RecordBatch:
    return pa.record_batch([pa.array(c) for c in columns], names=names)


def _combined(found: list[np.ndarray], length: int) -> pa.RecordBatch:
    """One row for equal blocks, with the stretches that they cover in ``places``:
    ``row``, ``start``, and ``text_hash`` (31 bits) and size (32 bits) in one number."""
    name, content, start, width, row, text_hash, text = np.concatenate(found, axis=1)
    order = np.lexsort((content, name))
    name, content, start, width, row, text_hash, text = (c[order] for c in (name, content, start, width, row, text_hash, text))
    end = start + width + length - 1
    other = np.r_[True, (name[1:] != name[:-1]) | (content[1:] != content[:-1])]
    # Blocks of one text that overlap are one stretch.
    apart = np.flatnonzero(other | np.r_[True, (text[1:] != text[:-1]) | (start[1:] > end[:-1])])
    size = end[np.r_[apart[1:], len(end)] - 1] - start[apart]
    places = np.stack([row[apart], start[apart], text_hash[apart] << 32 | size], axis=1)
    first = np.flatnonzero(other)
    ends = (np.searchsorted(apart, np.r_[first, len(name)]) * places.itemsize * 3).astype(np.int32)
    packed = pa.Array.from_buffers(pa.binary(), len(first), [None, pa.py_buffer(ends), pa.py_buffer(places.tobytes())])
    return pa.record_batch([pa.array(c[first]) for c in (name, content, width)] + [packed], names=["name", "content", "width", "places"])


def _block_rows(length: int):
    def run(batches):
        found, held, text = [], 0, 0
        for batch in batches:
            for data, row, text_hash in zip(*(batch.column(c).to_pylist() for c in ("text", "row", "text_hash"))):
                text += 1
                for blocks in blocks_of(_bytes(data), length):
                    found.append(np.concatenate([blocks, np.broadcast_to(np.array([[row], [text_hash], [text]]), (3, blocks.shape[1]))]))
                    held += blocks.shape[1]
                    if held > HELD:
                        yield _combined(found, length)
                        found, held = [], 0
        if held:
            yield _combined(found, length)

    return run


def beside(batches, keys: int):
    """Each sorted row with what it shares with the rows before and after it.

    Yields ``(columns, before, after)``; ``before[k]`` tells whether the first
    ``k + 1`` columns equal those of the row before.
    """
    held = last = None

    def compare(one, other):
        same = [one[0] == other[0]]
        for k in range(1, keys):
            same.append(same[-1] & (one[k] == other[k]))
        return same

    for batch in batches:
        columns = [c.to_numpy(zero_copy_only=False) for c in batch.columns]
        if not len(columns[0]):
            continue
        if held is not None:
            columns = [np.concatenate([h, c]) for h, c in zip(held, columns)]
        joints = compare([c[:-1] for c in columns], [c[1:] for c in columns])
        before = [np.r_[last[k] if last else False, j][:-1] for k, j in enumerate(joints)]
        yield [c[:-1] for c in columns], before, joints
        if len(columns[0]) > 1:
            last = [bool(j[-1]) for j in joints]
        held = [c[-1:].copy() for c in columns]
    if held is not None:
        yield held, [np.array([last[k] if last else False]) for k in range(keys)], [np.array([False])] * keys


def _judge_blocks(length: int):
    """Stretches of blocks that are repeated as a whole, and blocks to take apart.

    Of equal blocks only the first or last is taken apart, next to other content.
    """

    def run(batches):
        for (name, _, width, places), before, after in beside(batches, 2):
            count = np.fromiter(map(len, places), dtype=np.int64, count=len(places)) // 24
            size = np.fromiter((int.from_bytes(p[16:20], "little") for p in places), dtype=np.int64, count=len(places))
            whole = before[1] | after[1] | (count > 1) | (size > width + length - 1)
            apart = (before[0] & ~before[1]) | (after[0] & ~after[1])
            kept = np.flatnonzero(whole | apart)
            if not len(kept):
                continue
            for few in np.split(kept, np.flatnonzero(np.diff(np.cumsum(count[kept]) // HELD)) + 1):
                number = count[few]
                row, start, last = np.frombuffer(b"".join(places[few]), dtype=np.int64).reshape(-1, 3).T
                first = np.zeros(len(row), dtype=bool)
                first[np.cumsum(number) - number] = True
                whole_too, taken = np.repeat(whole[few], number), np.repeat(apart[few], number) & first
                # Only blocks to take apart need the rest; zeros take no room.
                columns = [np.where(taken, np.repeat(c[few], number), 0) for c in (name, width)]
                yield _batch([row, last >> 32, start, start + (last & 0xFFFFFFFF), *columns, whole_too, taken],
                             ["row", "text_hash", "start", "end", "name", "width", "whole", "apart"])

    return run


def _listed(column: pa.ListArray, names: list[str]):
    """For each row, the named fields of its list of structs as arrays."""
    ends, values = column.offsets.to_numpy(), column.values
    fields = [values.field(name).to_numpy(zero_copy_only=False) for name in names]
    for n in range(len(column)):
        yield [f[ends[n] : ends[n + 1]] for f in fields] if column[n].is_valid else [f[:0] for f in fields]


def _string_rows(length: int):
    names = ["name", "string", "row", "text_hash", "start"]

    def run(batches):
        found, held = [], 0
        for batch in batches:
            keys = (batch.column(c).to_pylist() for c in ("packed", *TEXT_KEY))
            for packed, row, text_hash, blocks in zip(*keys, _listed(batch.column("blocks"), ["name", "start", "width"])):
                data = _unpacked(packed)
                for name, first, width in zip(*blocks):
                    starts = np.arange(width)
                    strings = ByteHashes(data[first : first + width + length - 1]).of(starts, starts + length)
                    found.append([np.full(width, name), strings.view(np.int64), np.full(width, row), np.full(width, text_hash), starts + first])
                    held += width
                    if held > HELD:
                        yield _batch([np.concatenate(c) for c in zip(*found)], names)
                        found, held = [], 0
        if held:
            yield _batch([np.concatenate(c) for c in zip(*found)], names)

    return run


def _judge_strings(batches):
    for (_, _, row, text_hash, start), before, after in beside(batches, 2):
        keep = before[1] | after[1]
        yield _batch([row[keep], text_hash[keep], start[keep]], ["row", "text_hash", "start"])


def _cut(id_col: str):
    def run(batches):
        for batch in batches:
            out = []
            for packed, (start, end) in zip(batch.column("packed").to_pylist(), _listed(batch.column("spans"), ["start", "end"])):
                data = _unpacked(packed)
                edges = np.zeros(len(data) + 1, dtype=np.int32)
                np.add.at(edges, start, 1)
                np.add.at(edges, end, -1)
                gone = np.cumsum(edges[:-1]) > 0
                runs = np.count_nonzero(gone[1:] & ~gone[:-1]) + int(len(gone) > 0 and gone[0])
                kept = data[~gone].tobytes()
                out.append((len(data), len(data) - len(kept), runs, hashlib.sha256(kept).hexdigest()))
            sizes = list(zip(*out)) or [[]] * 4
            yield pa.record_batch([batch.column(id_col), *(pa.array(c, pa.int64()) for c in sizes[:3]), pa.array(sizes[3], pa.string())],
                                  names=[id_col, "n_bytes", "n_removed", "n_spans", "kept_sha256"])

    return run


def repeated_spans(texts: DataFrame, length: int = 200) -> DataFrame:
    """``(row, text_hash, start, end)``: stretches of bytes to remove, possibly overlapping.

    ``texts`` has ``text`` and the two columns that name it. Matches never cross texts.
    """
    long_texts = texts.select("text", *TEXT_KEY).filter(F.octet_length("text") >= length)
    blocks = long_texts.mapInArrow(_block_rows(length), "name long, content long, width long, places binary")
    judged = written(
        blocks.repartition("name").sortWithinPartitions("name", "content").mapInArrow(
            _judge_blocks(length), "row long, text_hash long, start long, end long, name long, width long, whole boolean, apart boolean"), "text-blocks")
    apart = judged.filter("apart").groupBy(*TEXT_KEY).agg(F.collect_list(F.struct("name", "start", "width")).alias("blocks"))
    # Rows that share a key are alike, but each of them counts.
    strings = _packed_texts(long_texts).join(apart, TEXT_KEY).select("packed", *TEXT_KEY, "blocks").mapInArrow(
        _string_rows(length), "name long, string long, row long, text_hash long, start long")
    # An anchor may be very common, so its strings are dealt out by their own hash too.
    again = strings.repartition("name", F.col("string").bitwiseAND(F.lit(15))).sortWithinPartitions("string", "name").select("string", "name", *TEXT_KEY, "start").mapInArrow(
        _judge_strings, "row long, text_hash long, start long")
    # Two stretches that start close together cover all that lies between them.
    near = [*TEXT_KEY, F.floor(F.col("start") / F.lit(length // 2 + 1)).alias("part")]
    found = again.withColumn("end", F.col("start") + length).unionByName(judged.filter("whole").select(*TEXT_KEY, "start", "end"))
    return found.groupBy(*near).agg(F.min("start").alias("start"), F.max("end").alias("end")).drop("part")


def remove_repeated(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 200) -> DataFrame:
    """``(id_col, n_bytes, n_removed, n_spans, kept_sha256)`` for every row.

    Null texts are empty. Rows with equal ids, or none, are texts of their own:
    a repeated row loses all that is long enough. Other columns are ignored.
    """
    texts = _keyed(docs, id_col, text_col)
    spans = written(repeated_spans(texts, length).groupBy(*TEXT_KEY).agg(
        F.collect_list(F.struct("start", "end")).alias("spans")), "repeated-spans")
    kind = docs.schema[id_col].dataType.simpleString()
    return _packed_texts(texts).join(spans, TEXT_KEY, "left").select(id_col, "packed", "spans").mapInArrow(
        _cut(id_col), f"{id_col} {kind}, n_bytes long, n_removed long, n_spans long, kept_sha256 string")
