"""Old accounts found again among invented authors with short names and edited profiles."""

import random

import numpy as np

from quillspark.plans.account_links import LEVELS, learn_weights, link_accounts

SCHEMA = "page_id long, name string, description string, firm_name string, since string, followers string"


def made_up_authors(count, dice):
    """Rows ``(new, old)`` of the same people; a third of them are called Ann Smith or Al Smith."""
    words = [f"word{n}" for n in range(300)]
    for n in range(count):
        last = "Smith" if n % 3 == 0 else f"Name{n % 40}"
        first = dice.choice(["Ann", "Al"]) if last == "Smith" else f"{chr(65 + n % 26)}x"
        text, firm, since, fans = dice.choices(words, k=12), f"Firm {dice.randrange(60)}", str(dice.randrange(2005, 2019)), dice.randrange(100, 90000)
        old = [1000 + n, f"{first} {last}", " ".join(text), firm, since, str(fans)]
        new = [5000 + n, f"{first[0]}. {last}", " ".join(text), firm, since, str(int(fans * dice.uniform(1, 1.3)))]
        new[dice.choice([2, 3, 4])] = dice.choice(["", "edited since"])
        yield tuple(new), tuple(old)


def test_accounts_of_the_same_person_are_found(spark):
    people = list(made_up_authors(300, random.Random(4)))
    new, old = [new for new, _ in people], [old for n, (_, old) in enumerate(people) if n % 4]
    new += [(9000, None, "", "", "", None), (9001, "", None, None, None, None)]
    found = {r.page_id: r for r in link_accounts(spark.createDataFrame(new, SCHEMA), spark.createDataFrame(old, SCHEMA)).collect()}
    assert set(found) == {row[0] for row in new}
    given = {p: r.old_page_id for p, r in found.items() if r.old_page_id is not None}
    assert len(set(given.values())) == len(given) and all(0.5 < found[p].probability <= 1 for p in given)
    wrong = [p for p, q in given.items() if q != p - 4000]
    missed = [row[0] for row in old if row[0] + 4000 not in given]
    assert len(wrong) <= 0.05 * len(given) and len(missed) <= 0.1 * len(old)


def test_nobody_to_link(spark):
    one = spark.createDataFrame([(1, "A. B", "text", "firm", "2010", "5")], SCHEMA)
    assert [tuple(r) for r in link_accounts(one, one.limit(0)).collect()] == [(1, None, None)]


def test_weights_of_known_shares_are_learned():
    # 70% of the candidates are the same person; their firms agree in 9 of 10 cases, strangers' in 1 of 20.
    dice = np.random.default_rng(1)
    same = dice.random(20000) < 0.7
    agree = lambda often: np.where(dice.random(20000) < np.where(same, often, 0.05), 1, 0)
    rows = np.stack([agree(0.8) * 2, agree(0.9), agree(0.9), agree(0.6) * 2], axis=1)
    patterns, counts = np.unique(rows, axis=0, return_counts=True)
    chance = [np.array([0.95, 0.05]) if size == 2 else np.array([0.95, 0.0001, 0.0499]) for size in LEVELS.values()]
    shares, prior = learn_weights(patterns, counts.astype(float), chance)
    assert abs(prior - 0.7) < 0.03 and abs(shares[1][1] - 0.9) < 0.03
