"""Reading CSV and JSON Lines files from a folder."""

from __future__ import annotations

import os
import tempfile

import pytest

from ratelake.sources import files


def _write(text: str, name: str, encoding: str) -> str:
    folder = tempfile.mkdtemp(prefix="files-")
    path = os.path.join(folder, name)
    with open(path, "w", encoding=encoding) as fh:
        fh.write(text)
    return path


def test_csv_skips_long_pads_short_and_keeps_latin1(spark):
    # Made-up upload for the test: a ';' separator, Latin-1 accents, doubled
    # quotes, a long line, a short line and a text rating.
    text = 'uid;movie;stars\n1;"Café ""noir""; 2";4.0\n2;20;3.5;extra\n3;30\n4;40;four\n'
    path = _write(text, "r.csv", "latin-1")
    df = files.read_csv(spark, path, sep=";")
    rows = sorted(tuple(r) for r in df.collect())
    assert rows == [("1", 'Café "noir"; 2', "4.0"), ("3", "30", None), ("4", "40", "four")]
    good, bad = files.canonical(df, "uid", "movie", "stars")
    assert good.count() == 0
    assert bad.count() == 3


def test_multichar_separator_and_typing(spark):
    path = _write("u::i::r\n1::10::4.5\n2:: 11 ::3.0\n", "r.csv", "latin-1")
    good, bad = files.canonical(files.read_csv(spark, path, sep="::"), "u", "i", "r")
    assert sorted(tuple(r) for r in good.collect()) == [(1, 10, 4.5), (2, 11, 3.0)]
    assert bad.count() == 0


def test_jsonl_drops_broken_lines_and_validates(spark):
    # Made-up JSON lines for the test, one of them truncated.
    path = _write('{"u": 1, "i": "12", "r": 4.5}\n{"u": 2, "i": 13, "r"\n{"u": 3, "i": 14, "r": 2}\n', "r.jsonl", "utf-8")
    df = files.load_validated(spark, path, "jsonl", ["u", "i", "r"])
    good, _ = files.canonical(df, "u", "i", "r")
    assert sorted(tuple(r) for r in good.collect()) == [(1, 12, 4.5), (3, 14, 2.0)]
    with pytest.raises(files.MissingColumns, match="missing: name"):
        files.load_validated(spark, path, "jsonl", ["u", "name"])
    with pytest.raises(ValueError, match="not accepted"):
        files.load_validated(spark, path, "xlsx", ["u"])
