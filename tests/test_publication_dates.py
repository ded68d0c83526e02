"""Publication dates from labels, against a search through the calendar."""

import datetime as dt
import itertools
import re

from made_up_site import SITE, profile
from quillspark import schemas
from quillspark.functions.dates import full_label_date, relative_label_date, weekday_label_date
from quillspark.plans.publication_dates import profile_sightings, publication_dates

MONTHS = "jan feb mar apr may jun jul aug sep oct nov dec".split()


def expected(label, day):
    """``(full, weekday, relative)`` dates of a label, found by trying every date."""
    low = label.lower()
    parts = re.fullmatch(r"(?:(\w{3}), )?(\w{3}|sept)\.? (\d{1,2})(?:, (\d{4})|(,? \d{1,2}:\d{2}(?: ?[ap]m)?)?)", low)
    full = weekday = None
    if parts and parts[2][:3] in MONTHS:
        month, number = MONTHS.index(parts[2][:3]) + 1, int(parts[3])
        if parts[4] and not parts[1]:
            try:
                full = dt.date(int(parts[4]), month, number)
            except ValueError:
                pass
        elif parts[1] and not parts[4]:
            dates = (day + dt.timedelta(1 - back) for back in range(15000))
            weekday = next((d for d in dates if (d.month, d.day, d.strftime("%a").lower()) == (month, number, parts[1])), None)
    return full, weekday, {"today": day, "yesterday": day - dt.timedelta(1)}.get(low)


def test_dates_of_labels(spark):
    days = [dt.date(2019, 12, 31), dt.date(2020, 2, 28), dt.date(2018, 1, 1), dt.date(2104, 3, 1)]
    labels = [f"{w}, {m} {d}{t}" for w, m, d, t in itertools.product(
        ("Thu", "sat"), ("Dec.", "Feb", "Sept.", "jan."), ("1", "01", "28", "29", "31", "0"), ("", ", 5:07 PM"))]
    labels += ["Dec. 20, 2018", "Feb. 29, 2019", "feb 29, 2020", "Sept 3, 2017", "Thu, Dec. 20, 2018", "Today", "YESTERDAY", "Tomorrow", "", "Mont. 3, 2018", "Thu Dec. 20"]
    rows = list(itertools.product(labels, days))
    found = spark.createDataFrame(rows, "label string, day date").select(
        "label", "day", full_label_date("label"), weekday_label_date("label", "day"), relative_label_date("label", "day")).collect()
    assert {tuple(r) for r in found} == {(label, day, *expected(label, day)) for label, day in rows}


def test_best_sighting_dates_an_article(spark):
    # Made-up visits of two profiles; the second delivery of page 3 is a repeat.
    at = lambda year, month, day: dt.datetime(year, month, day, 23, 30)
    pages = [
        (1, f"{SITE}/author/a", profile(("A", "/article/1", "Thu, Dec. 20"), ("B", "article/2/", "Today"), ("C", "/article/3", "soon")), at(2019, 12, 25)),
        (2, f"{SITE}/author/b", profile(("A", "/article/1", "Dec. 19, 2018"), ("B", "/article/2", "Yesterday")), at(2019, 12, 24)),
        (3, f"{SITE}/author/a", profile(("B", "/article/2", "Today"), ("D", "/article/4", "Tue, Jan. 1, 9:00 AM")), at(2019, 12, 30)),
        (3, f"{SITE}/author/a", profile(("B", "/article/2", "Today"), ("D", "/article/4", "Tue, Jan. 1, 9:00 AM")), at(2019, 12, 30)),
        (4, f"{SITE}/author/a", profile(("D", "/article/4", "Dec. 1, 2019")), None),
        (5, f"{SITE}/author/c", None, at(2019, 12, 30)),
    ]
    found = publication_dates(profile_sightings(spark.createDataFrame(pages, schemas.CAPTURES))).collect()
    assert {(r.url.removeprefix(SITE), r.published_on, r.form, r.sightings) for r in found} == {
        ("/article/1", dt.date(2018, 12, 19), "full", 2), ("/article/2", dt.date(2019, 12, 23), "relative", 3),
        ("/article/3", None, None, 1), ("/article/4", dt.date(2019, 1, 1), "weekday", 1)}
