"""Authors who came back under a new profile: which old account is the same person's?

Accounts are compared where the name agrees (first letter and last word, all that a
short name tells) together with one more field, so that a common name alone
makes no pairs. How often each field agrees by chance is measured on random
pairs; how often it agrees for the same person is learned from the candidates by
expectation-maximisation (the Fellegi-Sunter model). Both work on counts of
agreement patterns, of which there are at most a few dozen however many accounts
there are. A new account's candidates share its probability, and an old account goes
to the new one that fits it best.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from .extraction import follower_count

LEVELS = {"description": 3, "firm_name": 2, "since": 2, "followers": 3}
MISSING = -1
KEPT = ("account", *LEVELS)


def _prepared(accounts: DataFrame) -> DataFrame:
    name = F.btrim("name", F.lit(" "))
    person = F.when(name != "", F.concat(F.upper(F.substring(name, 1, 1)), F.lit(" "), F.lower(F.substring_index(name, " ", -1))))
    words = F.filter(F.split(F.lower("description"), " "), lambda word: word != "")
    return accounts.select(
        F.col("page_id").alias("account"), person.alias("person"), words.alias("description"), F.nullif("firm_name", F.lit("")).alias("firm_name"),
        F.nullif("since", F.lit("")).alias("since"), follower_count("followers").alias("followers"))


def _blocks(accounts: DataFrame) -> DataFrame:
    """One row for each field that may bring an account together with others of its name."""
    opening = F.when(F.size("description") > 0, F.array_join(F.slice("description", 1, 3), " "))
    shared = F.array(*(F.concat(F.lit(f"{n}:"), c) for n, c in enumerate((F.col("firm_name"), F.col("since"), opening))))
    return accounts.select("person", F.explode(F.array_compact(shared)).alias("shared"), F.struct(*KEPT).alias("one"))


def _level(field: str) -> Column:
    """How well a pair's values agree: 0 for not at all, more for better, -1 if one is missing."""
    one, other = F.col(f"new.{field}"), F.col(f"old.{field}")
    if field == "description":
        common, shorter = F.size(F.array_intersect(one, other)), F.least(F.size(F.array_distinct(one)), F.size(F.array_distinct(other)))
        level = F.when(shorter <= 0, MISSING).when(one == other, 2).when(common * 2 >= shorter, 1)
    elif field == "followers":
        level = F.when(F.abs(F.ln(one + 1) - F.ln(other + 1)) < 0.1, 2).when(F.abs(F.ln(one + 1) - F.ln(other + 1)) < 0.5, 1)
    else:
        level = F.when(one == other, 1)
    return F.when(one.isNull() | other.isNull(), MISSING).otherwise(F.coalesce(level, F.lit(0))).alias(field)


def _patterns(pairs: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Every combination of levels that occurs, and how often."""
    rows = pairs.groupBy(*LEVELS).count().collect()
    return np.array([[r[f] for f in LEVELS] for r in rows], dtype=int).reshape(-1, len(LEVELS)), np.array([r["count"] for r in rows], dtype=float)


def _shares(patterns: np.ndarray, weights: np.ndarray) -> list[np.ndarray]:
    """For each field the share of each level among pairs that have both values, never quite 0."""
    counts = [np.bincount(column[column >= 0], weights[column >= 0], minlength=size) + 0.1 for column, size in zip(patterns.T, LEVELS.values())]
    return [c / c.sum() for c in counts]


def _odds(patterns: np.ndarray, same: list[np.ndarray], chance: list[np.ndarray]) -> np.ndarray:
    ratios = [np.where(column >= 0, (s / c)[column], 1.0) for column, s, c in zip(patterns.T, same, chance)]
    return np.prod(ratios, axis=0)


def learn_weights(patterns: np.ndarray, counts: np.ndarray, chance: list[np.ndarray], rounds: int = 50) -> tuple[list[np.ndarray], float]:
    """Shares of levels among pairs of the same person, and the share of such pairs, by expectation-maximisation."""
    same, prior = [np.linspace(0.1, 1, size) / np.linspace(0.1, 1, size).sum() for size in LEVELS.values()], 0.5
    for _ in range(rounds):
        odds = prior / (1 - prior) * _odds(patterns, same, chance)
        belief = odds / (1 + odds)
        same = _shares(patterns, counts * belief)
        prior = float(np.clip((counts @ belief + 0.5) / (counts.sum() + 1), 0.01, 0.99))
    return same, prior


def link_accounts(new: DataFrame, old: DataFrame) -> DataFrame:
    """``(page_id, old_page_id, probability)`` for every row of ``new``.

    Both tables have ``page_id``, ``name``, ``description``, ``firm_name``, ``since`` and
    ``followers``; names in ``new`` may be short (``K. Mitenvor``). An old account is
    given to one new account at most, and only if it is more likely right than not;
    otherwise both columns are null.
    """
    new, old = _prepared(new).checkpoint(), _prepared(old).checkpoint()
    pairs = _blocks(new).withColumnRenamed("one", "new").join(_blocks(old).withColumnRenamed("one", "old"), ["person", "shared"])
    levels = [_level(field) for field in LEVELS]
    found = pairs.select(F.col("new.account").alias("page_id"), F.col("old.account").alias("old_page_id"), *levels).distinct().checkpoint()
    patterns, counts = _patterns(found)
    if not len(patterns):
        return new.select(F.col("account").alias("page_id"), F.lit(None).cast("long").alias("old_page_id"), F.lit(None).cast("double").alias("probability"))
    # As many places as accounts: about one random partner for each.
    places = F.pmod(F.xxhash64("account"), F.lit(max(old.count(), 1))).alias("place")
    strangers = new.select(places, F.struct(*KEPT).alias("new")).join(old.select(places, F.struct(*KEPT).alias("old")), "place")
    chance = _shares(*_patterns(strangers.filter("new.account != old.account").select(*levels)))
    same, prior = learn_weights(patterns, counts, chance)
    odds = prior / (1 - prior) * _odds(patterns, same, chance)
    weighed = new.sparkSession.createDataFrame(
        [(*map(int, pattern), float(o)) for pattern, o in zip(patterns, odds)], ", ".join(f"{f} int" for f in LEVELS) + ", odds double")
    scored = found.join(F.broadcast(weighed), list(LEVELS)).withColumn(
        "probability", F.col("odds") / (1 + F.sum("odds").over(W.partitionBy("page_id")))).filter("probability > 0.5")
    best = scored.groupBy("old_page_id").agg(F.max(F.struct("probability", -F.col("page_id"), "page_id")).alias("best"))
    return new.select(F.col("account").alias("page_id")).join(best.select("best.page_id", "old_page_id", "best.probability"), "page_id", "left")
