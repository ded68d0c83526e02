"""Operators on texts against brute-force versions, with odd rows: nulls, empty
and long texts, copies, empty tables and columns whose names clash."""

import hashlib
import os
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from quillspark.llm import decontaminate, langid, licences, packing, pii, simhash, substrings, tokens

SCHEMA = "doc_id long, text string, kind string, slot string, words string, bits string"
WORDS = "the of river stone light over under green house seven walk night paper cloud Tür école".split()


def made_texts(seed: int = 5) -> list:
    """Invented texts: random words, near copies, shared passages and odd values."""
    dice = random.Random(seed)
    say = lambda n: " ".join(dice.choice(WORDS) + str(dice.randrange(40)) for _ in range(n))  # a wide vocabulary
    texts = [say(dice.randrange(1, 120)) for _ in range(40)]
    long = say(300)
    texts += [long, long, long.replace(" ", "  ", 1), long + " end", say(9) + " " + long[200:900] + " " + say(9)]
    return texts + [None, "", " ", "!!", "a" * 450, "ab" * 300, "one line\n" * 60, texts[3], say(9000)]


def table(spark, texts):
    rows = [(n, t, "x", "y", "z", "w") for n, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(4)


@pytest.fixture(scope="module")
def docs(spark):
    return table(spark, made_texts()).cache()


def by_id(df):
    return {row[0]: row for row in df.collect()}


def components(n, linked):
    root = list(range(n))

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a in range(n):
        for b in range(a):
            if linked(a, b):
                x, y = find(a), find(b)
                root[max(x, y)] = min(x, y)
    return [find(x) for x in range(n)]


def test_simhash_groups(spark, docs):
    texts, prints = made_texts(), []
    for text in texts:
        words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
        grams = [b" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1))] if words else []
        hashes = [xxhash.xxh64_intdigest(g, 42) for g in grams]
        prints.append(sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)))
    want = components(len(texts), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 3)
    found = by_id(simhash.near_duplicates(docs))
    assert [found[n].bits % 2**64 for n in range(len(texts))] == prints
    assert [found[n].component_id for n in range(len(texts))] == want
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


def test_links_of_three_bits_always_meet():
    dice = np.random.default_rng(1)
    _, blocks = simhash.meeting_places(3)
    for _ in range(300):
        bits = dice.choice(64, 3, replace=False)
        assert any(sum(not block >> int(b) & 1 for b in bits) <= 2 for block in blocks)


def test_benchmark_overlap(spark, docs):
    texts = made_texts()
    items = [(1, " ".join(texts[5].split()[:14])), (2, "River1 stone"), (3, None), (4, ""), (5, texts[40][:400]), (5, texts[40][:400]), (None, "the")]
    windows = {}
    for item, text in items:
        words = [w.decode() for w in decontaminate.words_of(text)]
        size = min(10, len(words))
        for s in range(len(words) - size + 1 if words and item else 0):
            windows.setdefault(tuple(words[s : s + size]), set()).add(str(item))
    found = by_id(decontaminate.benchmark_overlap(docs, spark.createDataFrame(items, "item_id long, text string")))
    for n, text in enumerate(texts):
        words = [w.decode() for w in decontaminate.words_of(text)]
        hit, owners = set(), set()
        for size in {len(w) for w in windows}:
            for s in range(len(words) - size + 1):
                if tuple(words[s : s + size]) in windows:
                    hit.update(range(s, s + size))
                    owners |= windows[tuple(words[s : s + size])]
        assert found[n][1:] == (len(words), len(hit), sorted(owners))
    empty = spark.createDataFrame([], "item_id long, text string")
    assert decontaminate.benchmark_overlap(docs, empty).filter("n_hit > 0").count() == 0


def without_repeats(data):
    """What is left of each text, by looking at every string of 200 bytes."""
    seen = {}
    for text in data:
        for s in range(len(text) - 199):
            seen[text[s : s + 200]] = seen.get(text[s : s + 200], 0) + 1
    for text in data:
        gone = np.zeros(len(text) + 2, dtype=bool)
        for s in range(len(text) - 199):
            if seen[text[s : s + 200]] > 1:
                gone[s + 1 : s + 201] = True
        kept = bytes(b for b, g in zip(text, gone[1:]) if not g)
        yield len(text), gone.sum(), np.count_nonzero(gone[1:] & ~gone[:-1]), hashlib.sha256(kept).hexdigest()


def test_repeated_substrings(spark, docs):
    found = by_id(substrings.remove_repeated(docs))
    want = without_repeats([(t or "").encode() for t in made_texts()])
    assert [found[n][1:] for n in range(len(found))] == list(want)


def test_repeated_substrings_in_odd_rows(spark):
    dice = random.Random(5)
    noise = lambda size: "".join(dice.choices("abcdefgh ", k=size))
    shared = noise(260)
    # Equal ids with other texts, repeated rows, no id, texts that repeat themselves, and one longer than a segment.
    rows = [(1, noise(300) + shared), (1, shared + noise(300)), (2, noise(400)), (2, None), (3, "same " * 60), (3, "same " * 60), (None, noise(250)),
            (None, "ab" * 400), (4, "ab" * 150 + noise(50)), (5, "x" * 900 + noise(300) + "x" * 250), (6, noise(600_000) + shared), (7, "y" * 200), (8, "z" * 201)]
    found = substrings.remove_repeated(spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, row string"))
    want = [(n, *left) for (n, _), left in zip(rows, without_repeats([(t or "").encode() for _, t in rows]))]
    assert sorted(map(tuple, found.collect()), key=str) == sorted(want, key=str)
    assert substrings.remove_repeated(found.selectExpr("doc_id", "kept_sha256 AS text").limit(0)).count() == 0


def test_a_long_run_of_one_character_stays_small(spark):
    rows = [(1, "q" * 10_000_000), (2, "q" * 199)]
    assert [r.n_removed for r in substrings.remove_repeated(spark.createDataFrame(rows, "doc_id long, text string")).orderBy("doc_id").collect()] == [10_000_000, 0]
    found = [b.num_rows for b in substrings._block_rows(200)(iter([pa.record_batch({"text": ["q" * 3_000_000], "row": [1], "text_hash": [1]})]))]
    assert len(found) <= 6 and sum(found) <= 20


def test_languages(spark):
    dice = random.Random(2)
    sounds = {"one": "ka lo mi ne", "two": "sch ung ber itz", "three": "eau oui que ais"}  # invented languages
    rows = [(n, " ".join("".join(dice.choices(sounds[k].split(), k=3)) for _ in range(20)), k) for n, k in enumerate([*sounds] * 60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = langid.train(docs.filter("doc_id < 90"))
    found = by_id(langid.identify(docs, model))
    assert sum(found[n].lang_pred == k for n, _, k in rows if n >= 90) >= 88
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "12 !?"), (4, "日本")], "doc_id long, text string")
    assert [r.lang_pred for r in langid.identify(odd, model).orderBy("doc_id").collect()][:3] == ["und"] * 3
    assert langid.keep_known(odd, model).count() == 0
    nothing = langid.train(docs.limit(0))
    assert {r.lang_pred for r in langid.identify(odd, nothing).collect()} == {"und"}


def test_every_language_is_learned_however_often_texts_repeat(spark):
    # Five invented languages, each with thousands of copies of one text.
    words = {"l1": "kalomi nelo", "l2": "schung beritz", "l3": "eauoui queais", "l4": "ptyx wrgh", "l5": "zzaa vvoo"}
    rows = [(text, lang) for lang, text in words.items()] * 5000
    model = langid.train(spark.createDataFrame(rows, "text string, lang string"), docs_per_language=100)
    assert model.languages == tuple(words)
    assert {lang: model.predict(text, model.chance())[0] for lang, text in words.items()} == {lang: lang for lang in words}


PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def is_valid(kind, text):
    digits = re.sub("[^0-9]", "", text)
    if kind == "ip":
        return all(int(part) <= 255 for part in text.split("."))
    if kind == "card":
        return 13 <= len(digits) <= 19 and sum(sum(divmod(int(d) * (1 + n % 2), 10)) for n, d in enumerate(reversed(digits))) % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def test_personal_data(spark):
    # Invented contact data in odd places.
    texts = ["é a@b.com_x@c.de, 1.2.3.4.5.6.7.8", "300.1.1.1 and 001.2.3.4", "4539 1488-0343 6467 or 4539148803436468", "+1 (913) 555-3797.",
             "x" * 3000 + "@" + "y" * 3000, "7" * 5000, "a.b@c", None, "", "mail z@y.org\nmail z@y.org"] * 2
    found = by_id(pii.find_spans(table(spark, texts)))
    for n, text in enumerate(texts):
        want = [(k, m.start(), m.end()) for k, p in PATTERNS.items() for m in re.finditer(p, text or "") if is_valid(k, m.group())]
        assert [(s.kind, s.start, s.end) for s in found[n].spans if s.base] == want
    clean = by_id(pii.redact(table(spark, texts)))
    assert clean[9].text == "mail <EMAIL>\nmail <EMAIL>" and clean[7].text is None
    assert pii.find_spans(table(spark, texts).limit(0)).count() == 0


def test_examples_of_personal_data(spark):
    # Invented numbers and addresses; every span is compared with all valid ones of its text.
    dice = random.Random(8)
    parts = ["+1 (913) 555-3797", "1 (913) 555-3797", "12.5.2021 1000", "a.b@c.de", "x" * 40 + "@y.org", "10.0.0.1", "4539 1488-0343 6467", "word", "+44 20 7946 0" + "-" * 20 + "958"]
    texts = [" ; ".join(dice.choices(parts, k=12)) for _ in range(40)]
    spans = pii.propose(table(spark, texts)).cache()
    known = {}
    for s in spans.filter("valid").collect():
        known.setdefault(s.doc_id, set()).add((s.start, s.end))
    found = pii.labelled(spans).collect()
    assert len(found) == spans.count()
    for s in found:
        assert s.label == any(min(e, s.end) - max(b, s.start) >= 0.8 * max(e - b, s.end - s.start) for b, e in known.get(s.doc_id, ()))
    assert {s.label for s in found if s.kind == "number" and s.before.endswith("+") and s.found.startswith("1 ")} == {1.0}


def test_rare_secrets_are_found(spark):
    # Invented numbers and keys: four secrets among thousands of numbers.
    dice = random.Random(9)
    texts = [" and ".join(f"{dice.randrange(10**4, 10**9)} {dice.randrange(10**4)}" for _ in range(10)) + (" mail a@b.org" if n % 9 == 0 else "") for n in range(400)]
    for n in (50, 150, 250, 350):
        texts[n] += " token=" + "".join(dice.choices("abcdefXYZ0123456789", k=40))
    found = by_id(pii.find_spans(table(spark, texts), sample_size=600))
    assert [n for n in range(400) if any(s.kind == "secret" for s in found[n].spans)] == [50, 150, 250, 350]


def test_packing(spark, docs):
    tokenizers = pytest.importorskip("tokenizers")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library = tokenizers.Tokenizer.from_file(path)
    rows = packing.pack(docs, path, capacity=256).collect()
    for n, text in enumerate(made_texts()):
        ids = np.array(library.encode(text or "", add_special_tokens=False).ids + [0], dtype="<u4")
        pieces = sorted((r for r in rows if r.doc_id == n), key=lambda r: r.piece)
        assert [p.start for p in pieces] == [s for s, _ in packing.cut(len(ids), 256)]
        assert all(zlib.crc32(ids[p.start : p.start + p.length].tobytes()) == p.ids_crc32 for p in pieces)
    places = {}
    for r in sorted(rows, key=lambda r: r.offset):
        assert places.get(r.sequence_id, 0) == r.offset
        places[r.sequence_id] = r.offset + r.length
    assert max(places.values()) <= 256 and len(places) <= sum(r.length for r in rows) / 256 * 1.05 + 1


def test_ids_of_very_long_runs_of_blanks():
    tokenizers = pytest.importorskip("tokenizers")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    text = "a" + " " * 2_000_000 + "b <|endoftext|>"
    assert packing.token_ids(path, text).tolist() == tokenizers.Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids


def test_matching_is_best_fit():
    dice = random.Random(3)
    sizes = sorted((dice.randrange(1, 65) for _ in range(400)), reverse=True)
    gaps = []
    for size in sizes:
        best = min((g for g in gaps if g >= size), default=64)
        if best in gaps:
            gaps.remove(best)
        gaps.append(best - size)
    plan = packing.match({s: sizes.count(s) for s in sizes}, 64)
    assert plan[:, 2].max() < len(gaps)


def test_token_counts(spark, docs):
    tokenizers = pytest.importorskip("tokenizers")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    scores = tokens.load_scores(path)
    low = min(scores.values())
    vocabulary = [("<unk>", low)] + [(f"<0x{b:02X}>", low) for b in range(256)] + list(scores.items())
    library = tokenizers.Tokenizer(tokenizers.models.Unigram(vocabulary, unk_id=0, byte_fallback=True))
    library.pre_tokenizer = tokenizers.pre_tokenizers.Metaspace()
    found = by_id(tokens.count_tokens(docs, path))
    assert [found[n].n_tokens for n in range(docs.count())] == [len(library.encode(t or "", add_special_tokens=False).ids) for t in made_texts()]


def test_licences(spark):
    texts = ["Some prose.\nReleased under the MIT License.\nMore.", "released UNDER the -- mit license", "under the license of nature", None, "",
             licences.TEMPLATES[4][1].replace(", free of", ",\nfree of"), "Licensed under CC BY-NC 4.0.\nLicensed under the Apache License, Version 2.0."]
    found = by_id(licences.scan(table(spark, texts)))
    assert [found[n].licences for n in range(7)] == [["MIT"], ["MIT"], [], [], [], ["MIT"], ["Apache-2.0", "CC-BY-NC-4.0"]]


def test_licences_inside_longer_text(spark):
    permission = next(w for _, w in licences.TEMPLATES if w.startswith("Permission is hereby granted"))
    words = ("MIT License Copyright 2024 Ada " + permission + " The above copyright notice and this permission notice shall be included in all copies "
             "or substantial portions of the Software. THE SOFTWARE IS PROVIDED AS IS, WITHOUT WARRANTY OF ANY KIND").split()
    comments = "\n".join("# " + " ".join(words[n : n + 9]) for n in range(0, len(words), 9))
    texts = ["Copyright 2024 Ada. Released under the MIT License. See the file for details.", comments, comments + "\nimport os\n" * 50,
             "The licence of the driver was released under the rule of the house, and the MIT students read it. " * 5]
    found = by_id(licences.scan(table(spark, texts)))
    assert [found[n].licences for n in range(4)] == [["MIT"], ["MIT"], ["MIT"], []]


def test_related_licences_are_told_apart(spark):
    gpl = ("This program is free software; you can redistribute it and/or modify\nit under the terms of the GNU General Public License as published by\n"
           "the Free Software Foundation; either version 2 of the License, or\n(at your option) any later version.")
    bsd = [licences.BSD_OPENING, "\n1. " + licences.BSD_NOTICES.replace(". R", ".\n2. R"), "3. " + licences.BSD_NAMES, "\n" + licences.BSD_DISCLAIMER.upper()]
    texts = [gpl, gpl.replace("version 2", "version 3"), gpl.replace("GNU", "GNU Affero").replace("version 2", "version 3"),
             "\n".join([*bsd[:2], bsd[3]]), "\n".join(bsd), licences.BSD_OPENING]
    texts += [wording for _, wording in licences.TEMPLATES]
    found = by_id(licences.scan(table(spark, texts)))
    assert [found[n].licences for n in range(6)] == [["GPL-2.0"], ["GPL-3.0"], ["AGPL-3.0"], ["BSD-2-Clause"], ["BSD-3-Clause"], ["BSD-2-Clause", "BSD-3-Clause", "BSD-4-Clause"]]
    for n, (licence, wording) in enumerate(licences.TEMPLATES, 6):
        assert found[n].licences == [licence] or wording == licences.BSD_OPENING, (licence, found[n].licences)
