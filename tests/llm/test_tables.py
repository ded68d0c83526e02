"""Components, vectors and hash trees against plain versions."""

import random

import numpy as np

from quillspark.llm import embeddings, fixity
from quillspark.llm.components import connected_components
from test_texts import components


def test_connected_components(spark):
    dice = random.Random(4)
    edges = [(dice.randrange(200), dice.randrange(200)) for _ in range(120)] + [(n, n + 1) for n in range(300, 360)] + [(5, 5), (7, None)]
    linked = {frozenset(e) for e in edges}
    want = components(361, lambda a, b: frozenset((a, b)) in linked)
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "x long, y long")).collect()}
    assert all(found.get(n, n) == want[n] for n in range(361))


def test_near_duplicate_vectors(spark):
    dice = np.random.default_rng(6)
    middles = dice.normal(size=(12, 16))
    rows = [(n, (middles[n % 12] + dice.normal(size=16) * 0.2).tolist(), int(n % 12 // 4)) for n in range(400)]
    rows += [(400, rows[0][1], rows[0][2]), (401, None, 1), (402, [0.0] * 16, 1), (403, [float("nan")] + [1.0] * 15, 1), (404, rows[0][1], None), (405, [1.0, None], 1)]
    found = {r.vec_id: r for r in embeddings.near_duplicates(
        spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int"), shard_size=60).collect()}
    unit = {n: np.array(v, dtype=np.float32).astype(float) for n, v, label in rows if n <= 400}
    unit = {n: v / np.linalg.norm(v) for n, v in unit.items()}
    linked = lambda a, b: a in unit and b in unit and rows[a][2] == rows[b][2] and unit[a] @ unit[b] >= 0.93
    want = components(406, linked)
    links = [sum(linked(a, b) for b in range(406) if a != b) for a in range(406)]
    assert sum(found[n].n_links for n in range(406)) >= 0.95 * sum(links) and all(found[n].n_links <= links[n] for n in range(406))
    assert sum(found[n].component_id == want[n] for n in range(406)) >= 400
    assert [found[n].n_links for n in range(401, 406)] == [0] * 5


def test_chain_of_vectors_is_one_group(spark):
    # Neighbours on each arc lie 20 degrees apart; the ids jump along it.
    turns = [(1, 0), (2, 60), (3, 20), (4, 40), (5, 180), (9, 200), (6, 220), (8, 240), (7, 260)]
    rows = [(n, [float(np.cos(np.radians(t))), float(np.sin(np.radians(t)))], 1) for n, t in turns]
    found = {r.vec_id: r for r in embeddings.near_duplicates(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()}
    assert [found[n].component_id for n in range(1, 10)] == [1] * 4 + [5] * 5
    assert sorted(n for n in found if found[n].kept) == [1, 5]


def test_recall_leaves_out_copies(spark):
    # The first vector has 5,000 copies; one of its two links to other vectors is missing.
    unit = lambda t: np.array([np.cos(t), np.sin(t)]).tobytes()
    distinct = spark.createDataFrame([(1, 1, unit(0.0), 5000), (2, 1, unit(0.3), 1), (3, 1, unit(-0.3), 1)], "node long, label int, unit binary, copies long")
    found = spark.createDataFrame([(1, 4999 + 1)], "node long, links long")
    assert embeddings._recall(distinct, found, 0.93, 500) == 0.5


def test_fixity_audit(spark):
    # Invented pages; the second copy is damaged on purpose.
    pages = spark.createDataFrame([(n, f"http://a/{n}", "x" * (n * 37 % 5000)) for n in range(900)] + [(900, None, None)], "page_id long, url string, html string")
    records = fixity.warc_records(pages, 400).cache()
    copy = records.filter("page_id != 17").selectExpr("archive", "offset", "length", "page_id", "if(page_id = 555, concat(record, '!'), record) AS record")
    one, two = (fixity.hash_tree(fixity.record_hashes(r)) for r in (records, copy))
    assert sorted((r.page_id, r.state) for r in fixity.audit(one, two).collect()) == [(17, "missing"), (555, "changed")]
    assert [(r.page_id, r.state) for r in fixity.audit(two, one).collect() if r.page_id == 17] == [(17, "extra")]
    assert fixity.audit(one, one).count() == 0
