"""Licence statements in documents, by similarity to known wordings.

A passage (a line, a paragraph of several lines, or a run of words as long as a
template) is compared with templates by the Dice coefficient of their sets of word pairs. Two sets can only reach a
coefficient if their sizes are close, so a passage meets few templates, and
none when it lacks the words that every similar text must have.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The BSD licences open alike and differ in the conditions before the disclaimer.
BSD_OPENING = "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:"
BSD_NOTICES = (
    "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer. "
    "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution."
)
BSD_ADVERTISING = "All advertising materials mentioning features or use of this software must display the following acknowledgement: This product includes software developed by the organization."
BSD_NAMES = "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission."
BSD_DISCLAIMER = (
    "This software is provided by the copyright holders and contributors \"as is\" and any express or implied warranties, including, but not limited to, "
    "the implied warranties of merchantability and fitness for a particular purpose are disclaimed."
)
# Common wordings of licence notices, by SPDX identifier.
TEMPLATES = (
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"),
    ("MIT", "Released under the MIT License."),
    ("MIT", "This project is licensed under the terms of the MIT license."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-SA-4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
    ("BSD-3-Clause", BSD_OPENING),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-2.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 2 of the License, or (at your option) any later version."),
    ("LGPL-2.1", "This work is licensed under the GNU Lesser General Public License, version 2.1."),
    ("LGPL-2.1", "This library is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation, either version 2.1 of the License, or (at your option) any later version."),
    ("LGPL-3.0", "This work is licensed under the GNU Lesser General Public License, version 3."),
    ("LGPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."),
    ("AGPL-3.0", "This work is licensed under the GNU Affero General Public License, version 3."),
    ("AGPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."),
    ("CC-BY-NC-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."),
    ("CC-BY-ND-4.0", "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License."),
    ("CC-BY-NC-SA-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License."),
    ("CC-BY-NC-ND-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License."),
    ("CC-BY-3.0", "This work is licensed under a Creative Commons Attribution 3.0 Unported License."),
    ("CC-BY-SA-3.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 3.0 Unported License."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-ND-4.0", "Licensed under CC BY-ND 4.0."),
    ("CC-BY-NC-SA-4.0", "Licensed under CC BY-NC-SA 4.0."),
    ("CC-BY-NC-ND-4.0", "Licensed under CC BY-NC-ND 4.0."),
    ("0BSD", 'Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted. The software is provided "as is" and the author disclaims all warranties with regard to this software including all implied warranties of merchantability and fitness.'),
    ("BSD-2-Clause", BSD_OPENING),
    ("BSD-4-Clause", BSD_OPENING),
    ("BSD-2-Clause", " ".join((BSD_OPENING, BSD_NOTICES, BSD_DISCLAIMER))),
    ("BSD-3-Clause", " ".join((BSD_OPENING, BSD_NOTICES, BSD_NAMES, BSD_DISCLAIMER))),
    ("BSD-4-Clause", " ".join((BSD_OPENING, BSD_NOTICES, BSD_ADVERTISING, BSD_NAMES, BSD_DISCLAIMER))),
)
# Words found in any English text, of little use to tell a licence.
COMMON = frozenset("a and any are as at be by for from in is it may not of on or that the this to under with you".split())


def _pairs_in_order(text: Column) -> Column:
    """All neighbouring words, in lower case and without punctuation."""
    words = F.split(F.trim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", " ")), " ")
    pairs = F.zip_with(words, F.slice(words, F.lit(2), F.greatest(F.size(words), F.lit(1))), lambda a, b: F.concat(a, F.lit(" "), b))
    return F.filter(pairs, lambda p: p.isNotNull())


def word_pairs(text: Column) -> Column:
    """The set of neighbouring words, in lower case and without punctuation."""
    return F.array_distinct(_pairs_in_order(text))


def telling_words(pairs: list[str], min_dice: float) -> set[str]:
    """Words of which every text that is similar enough contains one, rare ones first."""
    words, left = set(), list(pairs)
    for word in sorted({w for p in pairs for w in p.split(" ")}, key=lambda w: (w in COMMON, -len(w), w)):
        # A text without the words so far can share only the pairs that are left.
        if 2 * len(left) < min_dice * (len(pairs) + len(left)):
            break
        words.add(word)
        left = [p for p in left if word not in p.split(" ")]
    return words


def _mentions(text: Column, words: list[str]) -> Column:
    """Whether the text holds one of the words; it is lowered once for all of them."""
    return F.exists(F.array(F.lower(text)), lambda t: reduce(lambda a, b: a | b, [t.contains(w) for w in words], F.lit(False)))


def _dice(pairs: Column, wanted: Column) -> Column:
    return 2 * F.size(F.array_intersect(pairs, wanted)) / (F.size(pairs) + F.size(wanted))


def _runs(texts: DataFrame, known: DataFrame, wordings: list, id_col: str, text_col: str, min_dice: float) -> DataFrame:
    """``(id_col, pairs)`` from where a run starts that is as long as a template and similar to it.

    The pairs go on for the longest template, so that each can be compared in full.
    The best run can start at a pair of the template, and the template's pairs
    must stand close together there. Of runs that overlap, the best is taken.
    """
    every = sorted({p for r in wordings for p in r.wanted})
    where = F.filter(F.transform("pairs", lambda p, i: F.when(p.isin(every), i)), lambda i: i.isNotNull())
    dense = lambda at: F.filter(at, lambda a, i: F.coalesce(F.get(at, i + F.col("least") - 1) - a < F.col("length"), F.lit(False)))
    run = lambda a: F.array_distinct(F.slice("pairs", a + 1, F.col("length")))
    placed = texts.select(id_col, _pairs_in_order(F.col(text_col)).alias("pairs")).withColumn("at", where).filter(
        F.size("at") >= min(r.least for r in wordings))
    near = placed.join(F.broadcast(known), F.size(dense(F.col("at"))) > 0).withColumn(
        "own", F.filter("at", lambda a: F.array_contains("wanted", F.get("pairs", a))))
    rated = near.withColumn("rated", F.transform(dense(F.col("own")), lambda a: F.struct(a.alias("at"), _dice(run(a), F.col("wanted")).alias("dice"))))
    beside = lambda r, i: F.coalesce(F.when(F.abs(F.get("rated", i)["at"] - r["at"]) < F.col("length"), F.get("rated", i)["dice"]), F.lit(0.0))
    best = F.filter("rated", lambda r, i: (r["dice"] >= min_dice) & (r["dice"] > beside(r, i - 1)) & (r["dice"] >= beside(r, i + 1)))
    return rated.select(id_col, "pairs", "length", F.explode(best).alias("best")).select(
        id_col, F.slice("pairs", F.col("best.at") + 1, max(r.length for r in wordings)).alias("pairs"))


def scan(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", templates=TEMPLATES, min_dice: float = 0.8) -> DataFrame:
    """``(id_col, licences, best_licence, best_dice)`` for every id.

    ``licences`` lists, sorted, the licence that each passage fits best of those it
    reaches ``min_dice`` with. A passage that fits several equally well counts for
    all of them, unless another passage tells which it is. The best is the first
    by name among equals. Null and empty texts, and
    texts without a licence, have an empty list and nulls. Rows that repeat an id
    give one row. ``templates`` are ``(licence, wording)`` pairs, a short list.
    """
    known = docs.sparkSession.createDataFrame(list(templates), "licence string, wording string").select(
        "licence", word_pairs(F.col("wording")).alias("wanted"), F.size(_pairs_in_order(F.col("wording"))).alias("length"))
    reach = min_dice / (2 - min_dice)
    # A text must share at least so many pairs to be similar enough.
    known = known.withColumn("n_wanted", F.size("wanted")).withColumn("least", F.ceil(F.col("n_wanted") * reach - 1e-9).cast("int"))
    wordings = known.select("wanted", "least", "length").collect()
    telling = sorted(set().union(*(telling_words(r.wanted, min_dice) for r in wordings)))
    text = F.col(text_col)
    passages = F.concat(F.split(text, "\n"), F.filter(F.split(text, r"\n[\x20\t\r]*\n"), lambda p: p.contains("\n")))
    texts = docs.filter(_mentions(text, telling))
    near = texts.select(F.col(id_col), F.explode(passages).alias("passage")).filter(
        _mentions(F.col("passage"), telling)).select(id_col, word_pairs(F.col("passage")).alias("pairs"))
    runs = _runs(texts, known, wordings, id_col, text_col, min_dice).withColumn("run", F.lit(True))
    near = near.withColumn("run", F.lit(False)).unionByName(runs)
    passage = F.when(F.col("run"), F.array_distinct(F.slice("pairs", F.lit(1), F.col("length")))).otherwise(F.col("pairs"))
    size = F.size(passage)
    shared = F.size(F.array_intersect(passage, F.col("wanted")))
    # Pairs that only one side has count against a licence, so that a longer match wins.
    hits = near.join(F.broadcast(known), (size >= F.col("n_wanted") * reach) & (size <= F.col("n_wanted") / reach)).withColumn(
        "dice", 2 * shared / (size + F.col("n_wanted"))).filter(F.col("dice") >= min_dice).withColumn("weight", 3 * shared - size - F.col("n_wanted"))
    met = hits.groupBy(id_col, "run", "pairs").agg(F.collect_set(F.struct("weight", (-F.col("dice")).alias("dice"), "licence")).alias("met"))
    fits = F.transform(F.filter("met", lambda m: m["weight"] == F.array_max("met")["weight"]), lambda m: F.struct(m["dice"].alias("dice"), m["licence"].alias("licence")))
    every = docs.select(id_col, F.lit(None).cast("array<struct<dice:double,licence:string>>").alias("fits"))
    found = every.unionByName(met.select(id_col, fits.alias("fits"))).groupBy(id_col).agg(F.collect_set("fits").alias("passages"))
    names = lambda p: F.array_distinct(p["licence"])
    clear = F.flatten(F.transform(F.filter("passages", lambda p: F.size(names(p)) == 1), names))
    kept = F.flatten(F.filter("passages", lambda p: (F.size(names(p)) == 1) | ~F.arrays_overlap(names(p), F.col("clear"))))
    told = found.withColumn("clear", clear).withColumn("kept", kept).withColumn("best", F.array_min("kept"))
    return told.select(id_col, F.array_sort(F.array_distinct("kept.licence")).alias("licences"), F.col("best.licence").alias("best_licence"), (-F.col("best.dice")).alias("best_dice"))
