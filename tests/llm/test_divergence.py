"""Divergence of sources against exact integer arithmetic in Python."""

import random
import re
import string
from collections import Counter

import pyarrow as pa

from quillspark.llm import divergence

TERM = re.compile("[^\x00-\x40\x5b-\x60\x7b-\x7f]+")
LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def plain_divergences(rows, min_docs, top):
    counts, held, found = {}, {}, {}
    for text, lang, source in rows:
        terms = [t.translate(LOWER) for t in TERM.findall(text or "")]
        counts.setdefault((lang or "", source or ""), Counter()).update(terms)
        held.setdefault(lang or "", Counter()).update(set(terms))
    for lang in held:
        kept = [t for t in held[lang] if held[lang][t] >= min_docs]
        groups = {s: c for (of, s), c in counts.items() if of == lang}

        def shares(count):
            total = sum(count[t] for t in kept) + len(kept)
            return {t: 1 + 10**9 * (count[t] + 1) // total for t in kept}

        share, common = {s: shares(c) for s, c in groups.items()}, shares(sum(groups.values(), Counter()))
        for s, p in share.items():
            pairs = [(-sum((p[t] - q[t]) ** 2 // q[t] for t in kept), o.encode()) for o, q in share.items() if o != s]
            terms = [(-((p[t] - common[t]) ** 2 // common[t]), t.encode()) for t in kept if groups[s][t] and p[t] > common[t]]
            for part, items in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                found |= {(lang, s, part, item.decode()): (-value, n) for n, (value, item) in enumerate(items, 1)}
    return found


def as_dict(df):
    return {(r.lang, r.source, r.part, r.item): (r.value, r["rank"]) for r in df.collect()}


def made_up_rows():
    dice = random.Random(8)
    words = ["Tea", "tea", "été", "ÉTÉ", "a", "b", "c's", "x1y", "日本", "\U0001f600", "zu", "Zu"]
    rows = [(" ".join(dice.choices(words, k=dice.randrange(40))), dice.choice(["en", "fr", None]), dice.choice(["s1", "s2", "ü", None])) for _ in range(300)]
    # A very long text, repeated rows, texts without terms, and a language that keeps no term.
    return rows + [("tea " * 200_000, "en", "s1"), (None, "en", "empty"), ("12 34", "en", "empty"), ("one", "de", "s1"), ("two", "de", "s2")] + [("tea time", "fr", "s1")] * 50


def test_divergences_are_exact(spark, monkeypatch):
    monkeypatch.setattr(divergence, "SHARD_ROWS", 7)
    monkeypatch.setattr(divergence, "MATRIX_CELLS", 9)
    rows = made_up_rows()
    docs = spark.createDataFrame([(*r, 1) for r in rows], "text string, lang string, source string, term int")
    assert as_dict(divergence.source_divergences(docs, min_docs=3, top=4)) == plain_divergences(rows, 3, 4)


def test_partial_counts_add_up_to_the_whole():
    batches = [pa.record_batch(dict(zip(("text", "lang", "source"), map(pa.array, zip(*made_up_rows()[n : n + 40]))))) for n in range(0, 300, 40)]
    counts = {limit: Counter() for limit in (5, 10**6)}
    for limit, count in counts.items():
        for part in divergence._counted(iter(batches), limit):
            for row in part.to_pylist():
                count[row["lang"], row["source"], row["term"]] += row["n"] + 1000 * row["docs"]
    assert counts[5] == counts[10**6]


def test_no_documents(spark):
    assert divergence.source_divergences(spark.createDataFrame([], "text string, lang string, source string")).count() == 0
