"""Page ranks against a dense solution of the reader's journey."""

import random

import numpy as np

from made_up_site import SITE, listing, save
from quillspark.plans.author_rank import listing_exposure, rank_pages
from quillspark.sources.tables import load


def dense_scores(exposure, cards, follow=0.85):
    pages = sorted({p for row in exposure for p in row[:2]} | {p for row in cards for p in row})
    at = {page: n for n, page in enumerate(pages)}
    weight = np.zeros((len(pages), len(pages)))
    for source, target, n in exposure:
        weight[at[source], at[target]] += n
    for author, article in set(cards):
        weight[at[author], at[article]] = weight[at[article], at[author]] = 1
    start = np.zeros(len(pages))
    start[[at[p] for p in {row[0] for row in exposure}]] = 1 / len({row[0] for row in exposure})
    out = weight.sum(axis=1, keepdims=True)
    step = np.where(out > 0, follow * weight / np.where(out, out, 1), 0) + np.outer(1 - follow * (out[:, 0] > 0), start)
    views = np.linalg.lstsq(np.vstack([step.T - np.eye(len(pages)), np.ones(len(pages))]), np.r_[np.zeros(len(pages)), 1], rcond=None)[0]
    return dict(zip(pages, views))


def test_scores_equal_the_dense_solution(spark):
    dice = random.Random(7)
    exposure = [(f"l{n % 4}", f"/author/{dice.randrange(12)}/{n // 40}", dice.randrange(1, 9)) for n in range(60)]
    exposure = [(a, b, n) for (a, b), n in {(a, b): n for a, b, n in exposure}.items()]
    # Some articles have many authors, some authors no article, and author 99 is on no listing.
    cards = [(f"/author/{dice.randrange(9)}/0", f"a{dice.randrange(25)}") for _ in range(70)] + [("/author/99", "lost")]
    found = {r.url: r for r in rank_pages(spark.createDataFrame(exposure, "listing_url string, author_url string, weight long"),
                                          spark.createDataFrame(cards, "author_url string, url string")).collect()}
    want = dense_scores(exposure, cards)
    assert set(found) == {page for page in want if not page.startswith("l")} | {"lost"}
    assert all(abs(r.score - want[r.url]) < 1e-10 for r in found.values())
    assert found["lost"].score == 0 and {r.kind for r in found.values()} == {"author", "article"}


def test_exposure_counts_captures_once(spark, tmp_path):
    page = listing(("Ada", "/author/ada"), ("Ada again", "author/ada/"), ("Reader", "/user/1"))
    captures = [(1, "/leaders/a", page, 1), (1, "/leaders/a", page, 1), (2, "/leaders/a", page, None), (3, "/leaders/a", "<p>maintenance</p>", 3)]
    found = listing_exposure(load(spark, save(spark, tmp_path, captures), "captures")).collect()
    assert [tuple(r) for r in found] == [(f"{SITE}/leaders/a", f"{SITE}/author/ada", 2)]


def test_no_links(spark):
    nothing = rank_pages(spark.createDataFrame([], "listing_url string, author_url string, weight long"), spark.createDataFrame([], "author_url string, url string"))
    assert nothing.count() == 0
