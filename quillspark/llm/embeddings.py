"""Near-duplicate vectors by search in a flat, pruned neighbour graph.

1. Equal vectors become one. The rest are dealt to shards, one for each centre of
   a k-means clustering of a sample; every vector joins its nearest shards, so
   that shards overlap.
2. Each shard links its vectors both ways to near ones, leaving out those that
   another neighbour leads to. The lists of all shards are united.
3. In each shard, every vector walks the united graph from the shard's medoids to
   its own surroundings, and from there on through everything within range. What
   it finds is checked by its exact cosine.
4. A sample of vectors is compared with all others. If too few links were found,
   the vectors join more shards, and the search is repeated.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .components import connected_components
from .storage import written

DEGREE = 24
CANDIDATES = 48
BEAM = 24
BLOCK = 256
QUERIES = 64
RANGE_SLACK = 0.05


def _unit_rows(batches):
    for batch in batches:
        units = []
        for vector in batch.column(1).to_pylist():
            array = np.array([np.nan if x is None else x for x in vector or []], dtype=np.float64)
            size = np.linalg.norm(array)
            units.append((array / size).tobytes() if np.isfinite(size) and size > 0 else None)
        yield pa.record_batch([batch.column(0), batch.column(2), pa.array(units, pa.binary())], names=["vec_id", "label", "unit"])


def _matrix(units) -> np.ndarray:
    return np.frombuffer(b"".join(units), dtype=np.float64).reshape(len(units), -1)


def centres_of(sample: np.ndarray, count: int, rounds: int = 5) -> np.ndarray:
    """Spherical k-means, started from the first vectors of the sample."""
    centres = sample[:count]
    for _ in range(rounds):
        nearest = np.argmax(sample @ centres.T, axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, sample)
        size = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(size > 0, sums / np.maximum(size, 1e-12), centres)
    return centres


def pruned_graph(vectors: np.ndarray) -> np.ndarray:
    """Up to ``DEGREE`` neighbours of each vector, -1 where there are fewer.

    Of the nearest candidates one is taken at a time, and the others that are much
    closer to it than to the vector itself are dropped.
    """
    n = len(vectors)
    wide = min(CANDIDATES, n - 1)
    graph = np.full((n, DEGREE), -1, dtype=np.int64)
    for at in range(0, n if wide > 0 else 0, BLOCK):
        near = vectors[at : at + BLOCK] @ vectors.T
        rows = np.arange(len(near))
        near[rows, rows + at] = -np.inf
        found = np.argpartition(-near, wide - 1, axis=1)[:, :wide]
        found = np.take_along_axis(found, np.argsort(-np.take_along_axis(near, found, 1), axis=1, kind="stable"), 1)
        gap = 1 - np.take_along_axis(near, found, 1)
        between = 1 - vectors[found] @ vectors[found].transpose(0, 2, 1)
        alive = np.ones(found.shape, dtype=bool)
        for k in range(DEGREE):
            best = np.argmax(alive, axis=1)
            some = alive[rows, best]
            graph[rows[some] + at, k] = found[rows, best][some]
            alive &= 1.2 * between[rows, best] > gap
            alive[rows, best] = False
    return graph


def medoids_of(vectors: np.ndarray) -> np.ndarray:
    """Where walks start: the vectors nearest to the centres of small clusters."""
    centres = centres_of(vectors, int(np.ceil(np.sqrt(len(vectors)))))
    return np.unique(np.argmax(centres @ vectors.T, axis=1))


def _raise_best(best: np.ndarray, who: np.ndarray, value: np.ndarray) -> np.ndarray:
    """The highest scores of each query, after those in ``value`` joined them."""
    width = best.shape[1]
    higher = np.flatnonzero(value > best.min(axis=1)[who])
    order = higher[np.lexsort((-value[higher], who[higher]))]
    who, value = who[order], value[order]
    place = np.arange(len(who)) - np.searchsorted(who, who)
    high = place < width
    more = np.full_like(best, -np.inf)
    more[who[high], place[high]] = value[high]
    return np.partition(np.concatenate([best, more], axis=1), width, axis=1)[:, width:]


def range_search(vectors: np.ndarray, starts: np.ndarray, neighbours: np.ndarray, medoids: np.ndarray, queries: np.ndarray, low: float) -> np.ndarray:
    """For each query (a row number), which vectors the walk finds at ``low`` or more.

    The neighbours of vector ``n`` are ``neighbours[starts[n]:starts[n + 1]]``.
    """
    n = len(vectors)
    asked, degrees = vectors[queries], np.diff(starts)
    # One entry for each query and vector, in one row: whether the walk met the
    # vector, and whether it is in range.
    met, found = np.zeros(len(queries) * n, dtype=bool), np.zeros(len(queries) * n, dtype=bool)
    turn = np.zeros(len(queries) * n, dtype=np.int32)
    best = np.full((len(queries), min(BEAM, n)), -np.inf)
    entry = (np.arange(len(queries))[:, None] * n + medoids).ravel()
    while len(entry):
        met[entry] = True
        who, node = np.divmod(entry, n)
        value = np.einsum("ij,ij->i", asked[who], vectors[node])
        found[entry[value >= low]] = True
        # Walk on from what is in range or among the best so far. The bar never
        # falls, so a vector that is below it now need not be kept for later.
        best = _raise_best(best, who, value)
        going = value >= np.minimum(low - RANGE_SLACK, best.min(axis=1))[who]
        who, opened = who[going], node[going]
        degree = degrees[opened]
        ends = np.cumsum(degree)
        near = neighbours[np.repeat(starts[opened] - ends + degree, degree) + np.arange(degree.sum())]
        entry = np.repeat(who * n, degree) + near
        entry = entry[~met[entry]]
        # A vector that several neighbours lead to is taken once.
        at = np.arange(len(entry), dtype=np.int32)
        turn[entry] = at
        entry = entry[turn[entry] == at]
    return found.reshape(len(queries), n)


def _edges(frame: pd.DataFrame) -> pd.DataFrame:
    ids = frame["node"].to_numpy()
    graph = pruned_graph(_matrix(frame["unit"]))
    near: list[set] = [set() for _ in ids]
    for row, places in enumerate(graph):
        for place in places[places >= 0]:
            near[row].add(ids[place])
            near[place].add(ids[row])
    return pd.DataFrame({"node": ids, "near": [list(n) for n in near]})


def _links(min_cosine: float):
    def run(frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.sort_values("node", ignore_index=True)
        ids, vectors = frame["node"].to_numpy(), _matrix(frame["unit"])
        copies, shard = frame["copies"].to_numpy(), frame["shard"].iloc[0]
        lists = [np.flatnonzero(np.isin(ids, near, assume_unique=True)) for near in frame["near"]]
        starts, neighbours = np.cumsum([0, *map(len, lists)]), np.concatenate(lists)
        # A pair that meets in several shards counts in the first of them.
        most = max(map(len, frame["shards"]))
        member = np.array([[*s, *[-1] * (most - len(s))] for s in frame["shards"]])
        count, root = np.zeros(len(ids), dtype=np.int64), np.arange(len(ids))
        medoids = medoids_of(vectors)
        for at in range(0, len(ids), QUERIES):
            queries = np.arange(at, min(at + QUERIES, len(ids)))
            near = range_search(vectors, starts, neighbours, medoids, queries, min_cosine)
            # Groups that a link joins become one, named by their smallest member.
            for query, row in zip(queries, near):
                joined = np.append(root[row], root[query])
                if (joined != joined[0]).any():
                    root[np.isin(root, joined)] = joined.min()
            one, two = np.nonzero(near)
            one = one + at
            one, two = one[one != two], two[one != two]
            earlier = np.zeros(len(one), dtype=bool)
            for k in range(member.shape[1]):
                mine = member[one, k]
                earlier |= (mine >= 0) & (mine < shard) & (member[two] == mine[:, None]).any(axis=1)
            np.add.at(count, one[~earlier], copies[two[~earlier]])
        return pd.DataFrame({"node": ids, "links": count, "root": ids[root]})

    return run


def _nearest_shards(centres: dict, overlap: int):
    def run(batches):
        for batch in batches:
            shards = []
            for label, unit in zip(batch.column("label").to_pylist(), batch.column("unit").to_pylist()):
                first, middle = centres[label, len(unit)]
                closest = np.argsort(-(middle @ np.frombuffer(unit)), kind="stable")[:overlap]
                shards.append(np.sort(closest + first).tolist())
            yield pa.record_batch([*batch.columns, pa.array(shards, pa.list_(pa.int64()))], names=[*batch.schema.names, "shards"])

    return run


def _recall(distinct: DataFrame, found: DataFrame, min_cosine: float, sample: int) -> float:
    """Share of all links between about ``sample`` vectors and different ones that were found."""
    asked = distinct.join(found, "node").orderBy(F.xxhash64("node")).limit(sample).select("node", "label", "unit", "copies", "links").collect()
    groups: dict = {}
    for row in asked:
        groups.setdefault((row.label, len(row.unit)), []).append(bytes(row.unit))
    queries = {key: _matrix(units) for key, units in groups.items()}

    def run(batches):
        for batch in batches:
            total = 0
            for label, unit, copies in zip(*(batch.column(c).to_pylist() for c in ("label", "unit", "copies"))):
                if (label, len(unit)) in queries:
                    total += copies * int(np.count_nonzero(queries[label, len(unit)] @ np.frombuffer(unit) >= min_cosine))
            yield pa.record_batch([pa.array([total])], names=["n"])

    true = distinct.select("label", "unit", "copies").mapInArrow(run, "n long").agg(F.sum("n")).first()[0] or 0
    own = sum(r.copies for r in asked)
    # Copies of a vector are linked to each other without a search.
    return sum(r.links - (r.copies - 1) for r in asked) / (true - own) if true > own else 1.0


def near_duplicates(vectors: DataFrame, min_cosine: float = 0.93, shard_size: int = 1500, sample_size: int = 20_000,
                    overlap: int = 2, min_recall: float = 0.98, audit_size: int = 500) -> DataFrame:
    """``(vec_id, n_links, component_id, kept, recall)`` for every row of ``vectors``.

    ``vectors`` has ``vec_id``, ``embedding`` and ``label``. Only vectors with the
    same label and length are compared; those that are null, zero or hold a null or
    non-finite number have no links, nor have those without a label. A shard holds
    about ``shard_size`` vectors, and each vector joins ``overlap`` of them. The centres
    come from about ``sample_size`` vectors. ``recall`` is the measured share of
    links found, over ``audit_size`` vectors.
    """
    units = written(vectors.select("vec_id", "embedding", "label").mapInArrow(
        _unit_rows, f"vec_id long, label {vectors.schema['label'].dataType.simpleString()}, unit binary"), "unit-vectors")
    distinct = written(units.dropna().groupBy("label", "unit").agg(F.min("vec_id").alias("node"), F.count("*").alias("copies")), "distinct-vectors")
    sizes = distinct.groupBy("label", F.octet_length("unit").alias("bytes")).count().collect()
    share = sample_size / max(sum(r["count"] for r in sizes), 1)
    sample: dict = {}
    for row in distinct.filter(F.pmod(F.xxhash64("node"), F.lit(1_000_003)) / 1_000_003 < share).select("label", "unit").collect():
        sample.setdefault((row.label, len(row.unit)), []).append(bytes(row.unit))
    centres, first = {}, 0
    for row in sizes:
        seen = _matrix(sample.get((row.label, row.bytes)) or [np.ones(row.bytes // 8).tobytes()])
        # A vector counts in each shard it joins, unless one shard takes them all.
        shards = 1 if row["count"] <= shard_size else -(-row["count"] * overlap // shard_size)
        centres[row.label, row.bytes] = first, centres_of(seen, shards)
        first += len(centres[row.label, row.bytes][1])
    shape = distinct.schema.simpleString()[7:-1].replace(":", " ").replace(",", ", ")
    while True:
        placed = written(distinct.mapInArrow(_nearest_shards(centres, overlap), f"{shape}, shards array<long>"), "vector-shards")
        members = placed.select("*", F.explode("shards").alias("shard"))
        graph = written(members.select("shard", "node", "unit").groupBy("shard").applyInPandas(_edges, "node long, near array<long>").groupBy("node").agg(
            F.array_distinct(F.flatten(F.collect_list("near"))).alias("near")), "vector-graph")
        found = written(members.join(graph, "node").groupBy("shard").applyInPandas(_links(min_cosine), "node long, links long, root long"), "vector-links")
        links = found.groupBy("node").agg(F.sum("links").alias("links")).join(distinct.select("node", "copies"), "node").select(
            "node", (F.col("links") + F.col("copies") - 1).alias("links"))
        recall = _recall(distinct, links.select("node", "links"), min_cosine, audit_size)
        if recall >= min_recall or overlap >= max((len(c) for _, c in centres.values()), default=1):
            break
        overlap += 1
    groups = connected_components(found.select("node", "root"), "vector-components")
    named = distinct.select("label", "unit", "node").join(links, "node").join(groups, "node", "left").select(
        "label", "unit", "links", F.coalesce("component", "node").alias("component"))
    return units.join(named, ["label", "unit"], "left").select(
        "vec_id", F.coalesce("links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component", "vec_id").alias("component_id"),
        (F.col("vec_id") == F.coalesce("component", "vec_id")).alias("kept"), F.lit(float(recall)).alias("recall"))
