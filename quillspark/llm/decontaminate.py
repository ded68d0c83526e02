"""Benchmark passages inside training documents, found by winnowing.

The unit of contamination is a window: ``WINDOW`` consecutive words of a
benchmark item, or the whole item when it is shorter. Each window is named by
the smallest hash among its ``GRAM``-word runs, so equal windows have equal
names wherever they stand. The names of the benchmark's windows fill a bit
table of fixed size. A document's windows whose names hit the table are joined
with the benchmark's windows on their words, which drops false hits, and the
words of all true hits are counted.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .storage import written

WINDOW = 10
GRAM = 5
TABLE_BITS = 24
# Digits, letters and all non-ASCII characters belong to words; A-Z are lowered.
WORD_BYTES = bytes(
    c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32 for c in range(256)
)


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8").translate(WORD_BYTES).split()


class WordHashes(dict):
    """Hash of each word; forgets all of them when it grows too large."""

    LIMIT = 200_000

    def __missing__(self, word: bytes) -> int:
        if len(self) >= self.LIMIT:
            self.clear()
        value = self[word] = xxhash.xxh64_intdigest(word)
        return value


def _runs(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash of every run of ``length`` consecutive words."""
    count = len(hashes) - length + 1
    total = np.zeros(max(count, 0), dtype=np.uint64)
    for j in range(length if count > 0 else 0):
        total = total * np.uint64(0x9E3779B97F4A7C15) + hashes[j : j + count]
    total ^= total >> np.uint64(31)
    total *= np.uint64(0xBF58476D1CE4E5B9)
    return total ^ (total >> np.uint64(29))


def window_names(hashes: np.ndarray, length: int) -> np.ndarray:
    """One name for each window of ``length`` words: its smallest run hash."""
    if length < WINDOW:
        return _runs(hashes, length) ^ np.uint64(length)
    runs = _runs(hashes, GRAM)
    count = len(hashes) - length + 1
    if count <= 0:
        return runs[:0]
    return np.minimum.reduce([runs[j : j + count] for j in range(length - GRAM + 1)])


def _slots(names: np.ndarray) -> np.ndarray:
    return (names & np.uint64((1 << TABLE_BITS) - 1)).astype(np.int64)


def _item_windows(batches):
    seen = WordHashes()
    for batch in batches:
        rows = []
        for item, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            words = words_of(text)
            if not words or item is None:
                continue
            length = min(WINDOW, len(words))
            names = _slots(window_names(np.array([seen[w] for w in words], dtype=np.uint64), length))
            rows += [(item, length, b" ".join(words[s : s + length]).decode("utf-8"), int(n)) for s, n in enumerate(names)]
        columns = list(zip(*rows)) or [[]] * 4
        yield pa.record_batch([pa.array(columns[0], pa.string()), pa.array(columns[1], pa.int32()),
                               pa.array(columns[2], pa.string()), pa.array(columns[3], pa.int64())],
                              names=["item_id", "length", "words", "slot"])


def _bit_table(windows: DataFrame) -> np.ndarray:
    """The benchmark's window names as a table of 2^24 bits (2 MB), however many there are."""
    cells = windows.groupBy(F.shiftright("slot", 6).alias("cell")).agg(
        F.bit_or(F.expr("shiftleft(1L, CAST(slot & 63 AS INT))")).alias("bits")).collect()
    table = np.zeros(1 << (TABLE_BITS - 6), dtype=np.int64)
    if cells:
        table[[c.cell for c in cells]] = [c.bits for c in cells]
    return table.view(np.uint8)


def _document_windows(table: np.ndarray, lengths: list[int], id_col: str):
    hit = pa.list_(pa.struct([("start", pa.int32()), ("length", pa.int32()), ("words", pa.string())]))

    def run(batches):
        seen = WordHashes()
        for batch in batches:
            counts, hits = [], []
            for text in batch.column(1).to_pylist():
                words, found = words_of(text), []
                hashes = np.fromiter(map(seen.__getitem__, words), dtype=np.uint64, count=len(words))
                for length in lengths:
                    slots = _slots(window_names(hashes, length))
                    for s in np.flatnonzero(table[slots >> 3] >> (slots & 7).astype(np.uint8) & 1).tolist():
                        found.append({"start": s, "length": length, "words": b" ".join(words[s : s + length]).decode("utf-8")})
                counts.append(len(words))
                hits.append(found)
            yield pa.record_batch([batch.column(0), pa.array(counts, pa.int64()), pa.array(hits, hit)],
                                  names=[id_col, "n_words", "hits"])

    return run


def benchmark_overlap(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      item_id_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """``(id_col, n_words, n_hit, items)`` for every document.

    ``n_hit`` counts the document's words inside any occurrence of a benchmark
    window; ``items`` holds the ids of the items whose windows occur, as text,
    sorted and without repeats. Null and empty texts have no words. Items
    without words or without an id are ignored. Rows that repeat an id count as
    copies of one document: they give one row. Other columns are ignored.
    """
    windows = written(
        benchmark.select(F.col(item_id_col).cast("string").alias("item_id"), F.col(item_text_col).alias("text"))
        .mapInArrow(_item_windows, "item_id string, length int, words string, slot long"),
        "benchmark-windows",
    )
    lengths = sorted(r.length for r in windows.select("length").distinct().collect())
    kind = docs.schema[id_col].dataType.simpleString()
    scanned = written(
        docs.select(id_col, text_col).mapInArrow(
            _document_windows(_bit_table(windows), lengths, id_col),
            f"{id_col} {kind}, n_words long, hits array<struct<start:int,length:int,words:string>>"),
        "document-windows",
    )
    owners = windows.groupBy("words", "length").agg(F.collect_set("item_id").alias("owners"))
    true_hits = scanned.select(id_col, F.explode("hits").alias("hit")).select(id_col, "hit.*").join(
        owners, ["words", "length"]).select(
        id_col, F.lit(None).cast("long").alias("n_words"),
        F.struct("start", (F.col("start") + F.col("length")).alias("end")).alias("span"), "owners")
    every = scanned.select(id_col, "n_words", F.lit(None).cast(true_hits.schema["span"].dataType).alias("span"),
                           F.lit(None).cast("array<string>").alias("owners"))
    joined = every.unionByName(true_hits).groupBy(id_col).agg(
        F.max("n_words").alias("n_words"), F.sort_array(F.collect_set("span")).alias("spans"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("owners")))).alias("items"))
    # Spans are sorted, so each adds what lies beyond the furthest end so far.
    covered = F.expr("""aggregate(spans, struct(0L AS n, 0L AS upto), (a, s) -> struct(
        a.n + greatest(0L, s.end - greatest(a.upto, CAST(s.start AS BIGINT))) AS n,
        greatest(a.upto, CAST(s.end AS BIGINT)) AS upto), a -> a.n)""")
    return joined.select(id_col, "n_words", covered.alias("n_hit"), "items")
