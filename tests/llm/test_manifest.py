"""The manifest of a dataset against a plain tree built in Python."""

import hashlib

from pyspark.sql import functions as F

from quillspark.llm import manifest


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def tree(nodes):
    """Top of the nodes, and for each of them its ``(left, right)`` siblings level by level."""
    paths, place = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for n, path in enumerate(paths):
            first = place[n] // 16 * 16
            path.append(("".join(nodes[first : place[n]]), "".join(nodes[place[n] + 1 : first + 16])))
            place[n] //= 16
        nodes = [sha("".join(nodes[n : n + 16])) for n in range(0, len(nodes), 16)]
    return nodes[0], paths


def field(value):
    return "-" if value is None else f"{len(str(value).encode())}:{value}"


# Sources of 1, 16, 17 and 300 rows and a null one; a repeated row, repeated ids and a null id.
ROWS = [(n, source, f"Text {n} ü" if n % 7 else None, "x") for source, size in (("a", 1), ("b", 16), ("ü", 17), ("c", 300), (None, 3)) for n in range(size)]
ROWS += [(5, "c", "Text 5 ü", "x"), (5, "c", "other", "x"), (None, "b", "", "x")]


def test_every_row_proves_its_place(spark):
    rows = spark.createDataFrame(ROWS, "id long, source string, text string, tree string")
    hashed = rows.withColumn("hash", manifest.row_digest(F.col("id"), F.col("source"), F.col("text")))
    found = manifest.prove(hashed, "source", "id", "hash", carried=["text"]).select(
        "id", "text", "leaf", "subroot", "root", "path", manifest.fold(F.col("leaf"), F.col("path")).alias("up"),
        manifest.fold(F.sha2(F.lit("changed"), 256), F.col("path")).alias("wrong"), manifest.siblings(F.col("path")).alias("siblings")).collect()
    groups = {}
    for key, source, text, _ in ROWS:
        groups.setdefault(source, []).append((key is not None, key or 0, sha(field(key) + field(source) + field(text))))
    names = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: tree([leaf for _, _, leaf in sorted(groups[s])]) for s in names}
    root, upper = tree([trees[s][0] for s in names])
    want = [(leaf, trees[s][0], root, path + above) for s, above in zip(names, upper)
            for (_, _, leaf), path in zip(sorted(groups[s]), trees[s][1])]
    assert sorted((r.leaf, r.subroot, r.root, [tuple(level) for level in r.path]) for r in found) == sorted(want)
    assert all(r.up == root != r.wrong for r in found)
    assert all(r.siblings == "".join(left + right for left, right in r.path) for r in found)


def test_one_row_is_its_own_root_and_no_rows_have_none(spark):
    rows = spark.createDataFrame([(1, "a", "f" * 64)], "id long, source string, hash string")
    only = manifest.prove(rows, "source", "id", "hash").first()
    assert (only.leaf, only.subroot, only.root, only.path) == ("f" * 64,) * 3 + ([],)
    assert manifest.prove(rows.limit(0), "source", "id", "hash").count() == 0
