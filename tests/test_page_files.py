"""Page files with made-up pages: damaged lines, later files and loads that die."""

import datetime as dt
import json

import pytest

from pyspark.errors import StreamingQueryException

from quillspark.sources.page_files import PageFileLoader

PAGES = [
    {"page_id": 1, "url": "a", "html": "<p>one\r\n two</p>\x00 \U0001f600 \\ \"", "fetched_at": "2019-01-02T03:04:05.000006Z"},
    {"page_id": 2, "url": "b", "html": ""},
    {"page_id": 2, "url": "b", "html": ""},
    {"url": "c"},
]


def write(folder, name, lines):
    folder.mkdir(exist_ok=True)
    (folder / name).write_text("\n".join(lines) + "\n", encoding="utf-8")


def stored(loader):
    return sorted((tuple(r) for r in loader.captures.read().collect()), key=str)


def test_whole_lines_are_stored_and_cut_ones_kept_aside(spark, tmp_path):
    lines = [json.dumps(page, ensure_ascii=False) for page in PAGES]
    cut = [lines[0][: len(lines[0]) // 2], '{"page_id":7,"url":"x', "{", "no page"]
    write(tmp_path / "in", "first.json", [lines[0], *cut, *lines[1:]])
    loader = PageFileLoader(spark, str(tmp_path / "in"), str(tmp_path / "out"))
    loader.load()
    want = [(p.get("page_id"), p["url"], p.get("html"), dt.datetime(2019, 1, 2, 3, 4, 5, 6) if "fetched_at" in p else None) for p in PAGES]
    assert stored(loader) == sorted(want, key=str)
    assert sorted(r.line for r in loader.cut_lines.read().collect()) == sorted(cut)
    assert loader.cut_lines.read().first().file.endswith("/in/first.json")
    # Only the new file is read by the next load.
    write(tmp_path / "in", "second.json", ['{"page_id":9,"url":"z"}'])
    loader.load()
    loader.load()
    assert len(stored(loader)) == len(want) + 1


def test_a_load_that_died_is_finished_by_the_next(spark, tmp_path, monkeypatch):
    write(tmp_path / "in", "pages.json", ['{"page_id":1,"url":"a"}', '{"page_id":2,"ur'])
    loader = PageFileLoader(spark, str(tmp_path / "in"), str(tmp_path / "out"))
    with monkeypatch.context() as patch:
        patch.setattr(loader.captures, "append", lambda *args, **kwargs: 1 / 0)
        with pytest.raises(StreamingQueryException):
            loader.load()
    assert stored(loader) == []
    loader.load()
    assert stored(loader) == [(1, "a", None, None)]
    assert loader.cut_lines.read().count() == 1
