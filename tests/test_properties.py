"""Properties over generated input: cleaning, link completion, first row per key."""

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from quillspark.functions.links import complete_link
from quillspark.functions.text import clean_text
from quillspark.operators.dedup import first_per_key

SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

# Whitespace is code points 9-13 and 28-32; everything above 127 counts too.
DIRTY = re.compile(r"[\t\n\x0b\x0c\r\x1c-\x20\x80-\U0010ffff]+")


def brute_clean(s):
    return None if s is None else DIRTY.sub(" ", s).strip(" ")


texts = st.lists(
    st.one_of(st.none(), st.text(alphabet=st.characters(blacklist_categories=("Cs",)), max_size=40)),
    min_size=1,
    max_size=30,
)


@SETTINGS
@given(values=texts)
def test_clean_text_matches_brute_force_and_is_idempotent(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    once = df.select("i", clean_text("v").alias("c"))
    rows = once.select("i", "c", clean_text("c").alias("cc")).orderBy("i").collect()
    assert [r.c for r in rows] == [brute_clean(v) for v in values]
    assert all(r.c == r.cc for r in rows)
    assert all(r.c is None or r.c.isascii() for r in rows)


hrefs = st.lists(st.text(alphabet="/ab.?#:Ax", max_size=12), min_size=1, max_size=30)


@SETTINGS
@given(values=hrefs)
def test_complete_link_matches_brute_force(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    got = [r.u for r in df.select("i", complete_link("https://news.example.com", "v").alias("u")).orderBy("i").collect()]
    assert got == ["https://news.example.com/" + v.strip("/") for v in values]


rows = st.lists(
    st.tuples(st.sampled_from(["k1", "k2", "k3", None]), st.integers(0, 5), st.integers(0, 5), st.text("xyz", max_size=3)),
    min_size=1,
    max_size=40,
)


@SETTINGS
@given(data=rows, parts=st.integers(1, 7))
def test_first_per_key_is_exact_and_independent_of_partitioning(spark, data, parts):
    df = spark.createDataFrame(data, "k string, a int, b int, v string")
    got = {tuple(r) for r in first_per_key(df.repartition(parts), "k", ["a", "b"], keep_count="n").collect()}
    want = set()
    for key in {d[0] for d in data if d[0] is not None}:
        group = [d for d in data if d[0] == key]
        first = min(group, key=lambda d: (d[1], d[2], d[3]))
        want.add((key, first[1], first[2], first[3], len(group)))
    assert got == want
    assert {tuple(r) for r in first_per_key(df.coalesce(1), "k", ["a", "b"], keep_count="n").collect()} == want
