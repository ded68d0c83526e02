"""SimHash fingerprints of whole texts, and near-duplicate groups of them.

A text's fingerprint has one bit per position: set when the bit is set in more
than half of the hashes of its word shingles. Texts that differ a little get
fingerprints that differ in few bits.

Groups are found without comparing all pairs, by meeting in the middle. Two
values that differ in at most two bits share a value that is one bit away from
both, so every fingerprint is sent to all values within one bit of it. Links
of three bits need one more step: the 64 bits are cut into three blocks, and
one block at a time is left out of the meeting. Some block holds at least one
of the three bits, and without it at most two bits differ. Fingerprints that
meet are compared in full.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .components import connected_components
from .storage import written

SEED = 42
HASH_BLOCK = 1 << 16


def fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """The unsigned 64-bit fingerprint of a text; 0 when it has no word."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    if len(words) < shingle_words:
        shingles = [b" ".join(words)]
    else:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words))))
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(s, SEED) for s in shingles), dtype=">u8")
    counts = np.zeros(64, dtype=np.int64)
    for start in range(0, len(hashes), HASH_BLOCK):
        block = hashes[start : start + HASH_BLOCK]
        counts += np.unpackbits(block.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int32)
    return int.from_bytes(np.packbits(2 * counts > len(hashes)).tobytes(), "big")


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3) -> DataFrame:
    """``(id_col, bits)``: the fingerprint of every row's whole text as a signed long."""

    def run(batches):
        for batch in batches:
            bits = [fingerprint(t, shingle_words) for t in batch.column(1).to_pylist()]
            yield pa.record_batch([batch.column(0), pa.array(np.array(bits, dtype=np.uint64).view(np.int64))],
                                  names=[id_col, "bits"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(run, f"{id_col} {kind}, bits long")


def meeting_places(max_bits: int) -> tuple[int, list[int]]:
    """How many bits to vary, and the mask of each block to leave out.

    Varying half of ``max_bits``, rounded down, finds links of an even number of
    bits. For an odd number one of three blocks is left out as well.
    """
    if max_bits % 2 == 0:
        return max_bits // 2, [0]
    cuts = (0, 21, 42, 64)
    return max_bits // 2, [sum(1 << b for b in range(lo, hi)) for lo, hi in zip(cuts, cuts[1:])]


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def _variants(max_bits: int) -> Column:
    """The steps from a fingerprint to each of its keys: the block left out,
    the bits kept, and the bit flipped."""
    radius, blocks = meeting_places(max_bits)
    if radius > 1:
        raise ValueError("links of more than 3 bits need too many variants per fingerprint")
    return F.array(*(
        F.struct(F.lit(n).cast("byte").alias("block"), F.lit(_signed((1 << 64) - 1 - left_out)).cast("long").alias("kept"),
                 F.lit(_signed(flip)).cast("long").alias("flip"))
        for n, left_out in enumerate(blocks)
        for flip in [0] + [1 << b for b in range(64) if not left_out >> b & 1] * radius
    ))


def link_group(bits: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Links ``(member, first of its component)`` that connect what lies within
    ``max_bits``: every pair is judged, one link for each member is returned."""
    links, left = [], np.unique(bits)
    while len(left):
        root, left = left[0], left[1:]
        reached = [root]
        while reached and len(left):
            near = np.bitwise_count((left ^ reached.pop()).view(np.uint64)) <= max_bits
            if near.any():
                found, left = left[near], left[~near]
                links += [(int(x), int(root)) for x in found]
                reached += list(found)
    return links


def _linked(max_bits: int):
    """Links among fingerprints that share a key, from rows sorted by key."""

    def pack(pairs):
        table = np.array(pairs, dtype=np.int64).reshape(-1, 2)
        return pa.record_batch([pa.array(table[:, 0]), pa.array(table[:, 1])], names=["a", "b"])

    def run(batches):
        last, waiting = None, []
        for batch in batches:
            block, value, bits = (c.to_numpy(zero_copy_only=False) for c in batch.columns)
            if not len(bits):
                continue
            starts = np.flatnonzero(np.r_[True, (value[1:] != value[:-1]) | (block[1:] != block[:-1])])
            ends, pairs = np.r_[starts[1:], len(bits)], []
            if last != (block[0], value[0]):
                pairs += link_group(np.concatenate(waiting), max_bits) if waiting else []
                waiting = []
            if len(starts) > 1:
                if waiting:
                    pairs += link_group(np.concatenate([*waiting, bits[: ends[0]]]), max_bits)
                inner = slice(1 if waiting else 0, -1)
                for s, e in zip(starts[inner], ends[inner]):
                    if e - s > 1:
                        pairs += link_group(bits[s:e], max_bits)
                waiting = []
            waiting.append(bits[starts[-1] :].copy())
            last = (block[-1], value[-1])
            yield pack(pairs)
        if waiting:
            yield pack(link_group(np.concatenate(waiting), max_bits))

    return run


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3,
                    max_bits: int = 3) -> DataFrame:
    """``(id_col, bits, component_id)`` for every row of ``docs``.

    ``component_id`` is the smallest id that links of at most ``max_bits``
    (0 to 3) differing bits reach, the row's own included. Null and empty texts,
    and texts without a word, have the fingerprint 0 and are linked like any
    other. Rows repeat in the result as they do in ``docs``; other columns of
    ``docs`` are ignored. ``id_col`` must be a whole number; null ids stay and
    do not name a component.
    """
    prints = written(fingerprints(docs, id_col, text_col, shingle_words), "fingerprints")
    # One row per fingerprint from here on: copies cost nothing more.
    distinct = written(prints.groupBy("bits").agg(F.min(id_col).cast("long").alias("first_id")), "fingerprint-groups")
    sent = distinct.select("bits", F.explode(_variants(max_bits)).alias("key")).select(
        "key.block", F.expr("bits & key.kept ^ key.flip").alias("value"), "bits")
    links = sent.repartition("block", "value").sortWithinPartitions("value", "block").mapInArrow(
        _linked(max_bits), "a long, b long").distinct()
    groups = connected_components(links, "fingerprint-links")
    named = distinct.join(groups, distinct.bits == groups.node, "left").select(
        "bits", "first_id", F.coalesce("component", "bits").alias("component"))
    smallest = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    of_bits = written(named.join(smallest, "component").select("bits", "component_id"), "fingerprint-components")
    return prints.join(of_bits, "bits", "left").select(id_col, "bits", "component_id")


def hex_digits(bits) -> Column:
    """A fingerprint as 16 lower-case hex digits."""
    return F.lpad(F.lower(F.hex(bits)), 16, "0")
