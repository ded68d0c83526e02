"""Start lists read as whole CSV files."""

import pytest

from quillspark.sources.start_files import first_fields, read_start_folder, start_file_records


@pytest.mark.parametrize("content, urls", [
    (None, []),
    ("", []),
    ("url,frequency\r\na,1\r\n\r\n,2\rb", ["url", "a", "", "b"]),
    ('"a\r\nb",x\n"say ""hi"", all",y\n', ["a\nb", 'say "hi", all']),
    ('"a"b"c,d\nx"y,z\n a ,\n', ['ab"c', 'x"y', " a "]),
    ('a,"note\nover, lines"\nb', ["a", "b"]),
    ('a\n"open,\nto the end', ["a", "open,\nto the end"]),
    ('""\n' + "u" * 200_000, ["", "u" * 200_000]),
])
def test_first_fields(content, urls):
    assert first_fields(content) == urls


def test_records_are_numbered_within_their_file(spark, tmp_path):
    files = spark.createDataFrame([(7, "a\n\nb\n"), (8, None), (9, "c")], "file_id long, content string")
    assert sorted(map(tuple, start_file_records(files).collect())) == [(7, 1, "a"), (7, 2, "b"), (9, 1, "c")]
    (tmp_path / "one.csv").write_text('"a\nb",1\nc,2\n')
    (tmp_path / "two.csv").write_text("d\n")
    rows = read_start_folder(spark, str(tmp_path)).collect()
    assert sorted((r.file.rsplit("/", 1)[1], r.record, r.url) for r in rows) == [
        ("one.csv", 1, "a\nb"), ("one.csv", 2, "c"), ("two.csv", 1, "d")]
