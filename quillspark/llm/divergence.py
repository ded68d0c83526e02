"""How the wording of each source differs from the other sources in its language.

Terms are counted batch by batch with Arrow's own functions, and the partial
counts are merged by Spark. Each language keeps the terms that several of its
documents hold. The divergence of two sources is a sum over these terms,
so they are dealt into shards: a shard lays its terms out as a matrix with one
column for each source, and adds its share to every pair of sources.

Shares are whole numbers, in billionths and rounded down, and so are divergences:
results don't depend on the order in which they are added up.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from .storage import written

# What lies between terms: every ASCII character that is no letter.
GAPS = r"[\x00-\x40\x5B-\x60\x7B-\x7F]+"
SHARD_ROWS = 200_000
MATRIX_CELLS = 2_000_000
HELD_ROWS = 500_000


def term_counts(batch: pa.RecordBatch) -> pa.Table:
    """``(lang, source, term, n, docs)`` of one batch of ``(text, lang, source)``.

    An empty term with ``n = 0`` stands for each pair of language and source.
    """
    text, lang, source = (pc.fill_null(batch.column(c), "") for c in ("text", "lang", "source"))
    words = pc.split_pattern_regex(pc.ascii_lower(text), GAPS)
    term = pc.list_flatten(words).dictionary_encode()
    each = pa.table({"row": pc.list_parent_indices(words), "term": term.indices})
    each = each.group_by(["row", "term"]).aggregate([([], "count_all")])
    rows, names = each.column("row"), term.dictionary.take(each.column("term"))
    empty = pa.table({"lang": lang, "source": source, "term": pa.repeat("", len(text)), "n": pa.repeat(0, len(text)), "docs": pa.repeat(1, len(text))})
    found = pa.table({"lang": lang.take(rows), "source": source.take(rows), "term": names, "n": each.column("count_all"), "docs": pa.repeat(1, len(rows))})
    return _merged([found.filter(pc.not_equal(found.column("term"), "")), empty])


def _merged(tables: list[pa.Table]) -> pa.Table:
    joined = pa.concat_tables(tables).group_by(["lang", "source", "term"]).aggregate([("n", "sum"), ("docs", "sum")])
    return joined.select(["lang", "source", "term", "n_sum", "docs_sum"]).rename_columns(["lang", "source", "term", "n", "docs"])


def _counted(batches, limit: int = HELD_ROWS):
    """Merged counts of many batches; at most about ``limit`` rows are held at a time."""
    held, rows = [], 0
    for batch in batches:
        held.append(term_counts(batch))
        rows += len(held[-1])
        if rows > limit:
            held = [_merged(held)]
            rows = len(held[0])
            if rows > limit // 2:
                yield from held[0].to_batches()
                held, rows = [], 0
    if held:
        yield from _merged(held).to_batches()


def billionths(count: np.ndarray, total: np.ndarray | int) -> np.ndarray:
    """``1 + floor(10**9 * count / total)`` by long division, exact for totals below 9 * 10**15."""
    share, rest = np.zeros_like(count), count
    for _ in range(3):
        share, rest = share * 1000 + rest * 1000 // total, rest * 1000 % total
    return share + 1


def _excess(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) * (p - q) // q


def _shard_divergences(top: int, cells: int):
    """A shard's share of every pair, and its ``top`` terms of each source."""

    def run(counts: pa.Table, sources: pa.Table) -> pa.Table:
        names = sources.column("source").to_pylist()
        size, lang = len(names), sources.column("lang")[0].as_py()
        total, terms, all_n = (sources.column(c).to_numpy() for c in ("n", "terms", "lang_n"))
        counts = counts.sort_by("term")
        code = counts.column("term").combine_chunks().dictionary_encode() if len(counts) else pa.array([], pa.string()).dictionary_encode()
        term, words = code.indices.to_numpy(), code.dictionary
        place = {name: n for n, name in enumerate(names)}
        column = np.array([place[s] for s in counts.column("source").to_pylist()], dtype=np.int64)
        n = counts.column("n").to_numpy()
        pairs, step, best = np.zeros((size, size), dtype=np.int64), max(1, cells // size), [np.zeros((3, 0), dtype=np.int64)]
        for first in range(0, len(words), step):
            here = slice(*np.searchsorted(term, [first, first + step]))
            matrix = np.zeros((min(step, len(words) - first), size), dtype=np.int64)
            matrix[term[here] - first, column[here]] = n[here]
            share = billionths(matrix + 1, total + terms)
            for one in range(size):
                pairs[one] += _excess(share[:, one : one + 1], share).sum(axis=0)
            common = billionths(matrix.sum(axis=1, keepdims=True) + 1, all_n[0] + terms[0])
            row, which = np.nonzero((matrix > 0) & (share > common))
            best.append(np.stack([which, _excess(share, common)[row, which], row + first]))
        which, value, row = np.concatenate(best, axis=1)
        order = np.lexsort((row, -value, which))
        starts = np.searchsorted(which[order], np.arange(size))
        order = order[np.arange(len(order)) - starts[which[order]] < top]
        one, other = np.nonzero(~np.eye(size, dtype=bool))
        label = pa.array(names, pa.string())
        return pa.table({
            "lang": pa.repeat(lang, len(one) + len(order)),
            "source": pa.concat_arrays([label.take(pa.array(one)), label.take(pa.array(which[order]))]),
            "part": pa.concat_arrays([pa.repeat("pair", len(one)), pa.repeat("term", len(order))]),
            "item": pa.concat_arrays([label.take(pa.array(other)), words.take(pa.array(row[order]))]),
            "value": pa.array(np.concatenate([pairs[one, other], value[order]])),
        })

    return run


def source_divergences(docs: DataFrame, min_docs: int = 3, top: int = 200) -> DataFrame:
    """``(lang, source, part, item, value, rank)`` from ``text``, ``lang`` and ``source``.

    ``part`` is ``pair`` (``item`` is another source of the language, ``value`` the
    divergence from it over all kept terms) or ``term`` (one of the ``top`` terms
    that ``source`` uses more than its language does). A language keeps the
    terms found in ``min_docs`` of its documents. Greatest values rank first, ties
    in the order of their items. Nulls count as empty strings; a source without
    text is compared like any other; repeated rows count each time; further
    columns are ignored; an empty table gives no rows.

    The result has a row for every two sources of a language, and the work
    grows with that number.
    """
    counts = written(
        docs.select("text", "lang", "source").mapInArrow(_counted, "lang string, source string, term string, n long, docs long")
        .groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs")), "term-counts")
    kept = counts.filter("term != ''").groupBy("lang", "term").agg(F.sum("docs").alias("docs")).filter(F.col("docs") >= min_docs).select("lang", "term")
    known = written(counts.select("lang", "source", "term", "n").join(kept, ["lang", "term"]), "kept-term-counts")
    terms = known.select("lang", "term").distinct().groupBy("lang").agg(F.count("*").alias("terms"))
    sums = known.groupBy("lang", "source").agg(F.sum("n").alias("n"), F.count("*").alias("rows"))
    whole = W.partitionBy("lang")
    sources = written(
        counts.filter("term = ''").select("lang", "source").join(sums, ["lang", "source"], "left").join(terms, "lang", "left").fillna(0).select(
            "lang", "source", "n", "terms", F.sum("n").over(whole).alias("lang_n"),
            F.ceil((F.sum("rows").over(whole) + 1) / SHARD_ROWS).alias("shards")), "term-sources")
    sharded = known.join(sources.select("lang", "shards").distinct(), "lang").withColumn("shard", F.pmod(F.xxhash64("term"), F.col("shards"))).drop("shards")
    everywhere = sources.withColumn("shard", F.explode(F.sequence(F.lit(0).cast("long"), F.col("shards") - 1))).drop("shards")
    parts = sharded.groupBy("lang", "shard").cogroup(everywhere.groupBy("lang", "shard")).applyInArrow(
        _shard_divergences(top, MATRIX_CELLS), "lang string, source string, part string, item string, value long")
    place = F.row_number().over(W.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item"))
    return parts.groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value")).withColumn("rank", place).filter(
        (F.col("part") == "pair") | (F.col("rank") <= top))
