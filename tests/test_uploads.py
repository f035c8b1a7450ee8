"""Upload parsing against a plain sequential parser, on built files and the test tables."""

from __future__ import annotations

import datetime as dt
import json

import duckdb
import pytest

from ratelake.sources import uploads as U

FILES_SCHEMA = (
    "file_id bigint, dataset string, kind string, file_format string, field_sep string, encoding string, "
    "user_col string, item_col string, rating_col string, item_id_col string, name_col string, "
    "genre_col string, genre_sep string, uploaded_at timestamp"
)


def split_outside_quotes(text: str, sep: str) -> list[str]:
    out, cur, inside, i = [], [], False, 0
    while i < len(text):
        if text[i] == '"':
            inside = not inside
            cur.append(text[i])
            i += 1
        elif not inside and text.startswith(sep, i):
            out.append("".join(cur))
            cur = []
            i += len(sep)
        else:
            cur.append(text[i])
            i += 1
    out.append("".join(cur))
    return out


def unquote(v: str) -> str:
    if len(v) >= 2 and v.startswith('"') and v.endswith('"'):
        return v[1:-1].replace('""', '"')
    return v


def brute_csv(lines: list[tuple[int, str]], sep: str):
    """Sequential reading: (first line_no, fields) per record."""
    records, buf, start = [], None, None
    for no, line in sorted(set(lines)):
        if buf is None:
            if line.strip() == "":
                continue
            buf, start = line, no
        else:
            buf = buf + "\n" + line
        if buf.count('"') % 2 == 0:
            records.append((start, [unquote(f) for f in split_outside_quotes(buf, sep)]))
            buf = None
    if buf is not None:
        records.append((start, [unquote(f) for f in split_outside_quotes(buf, sep)]))
    return records


def brute_cells(lines, sep):
    recs = brute_csv(lines, sep)
    header = recs[0][1]
    cells = set()
    for no, fields in recs[1:]:
        if len(fields) > len(header):
            continue
        for k, name in enumerate(header):
            cells.add((no, name, fields[k] if k < len(fields) else None))
    return cells


def _files(spark, rows):
    now = dt.datetime(2024, 1, 1)
    full = [r + (now,) for r in rows]
    return spark.createDataFrame(full, FILES_SCHEMA)


def test_built_csv_with_odd_rows(spark):
    # Made-up upload for the test: quoted separators, a quoted newline, doubled
    # quotes, a blank line, a short record, a long record and a bad rating.
    lines = [
        (1, 1, "user::item::stars"),
        (1, 2, '7::"1::2"::4.0'),
        (1, 3, '8::"multi'),
        (1, 4, 'line ""quoted"""::3.5'),
        (1, 5, ""),
        (1, 6, "9::10"),
        (1, 7, "9::10::2.0::extra"),
        (1, 8, "10::11::four"),
        (1, 8, "10::11::four"),
    ]
    files = _files(spark, [(1, "d", "ratings", "csv", "::", "latin-1", "user", "item", "stars",
                            None, None, None, None)])
    df = spark.createDataFrame(lines, "file_id bigint, line_no bigint, line string")
    got = {(r["line_no"], r["field"], r["value"]) for r in U.read_csv_fields(files, df).collect()}
    expected = brute_cells([(n, t) for _, n, t in lines], "::")
    assert got == expected
    assert (3, "item", 'multi\nline "quoted"') in got
    assert (6, "stars", None) in got
    assert not any(no == 7 for no, _, _ in got)
    typed = {r["line_no"]: r["reason"] for r in U.typed_ratings(files, df).collect()}
    assert typed == {2: "item", 3: "item", 6: "rating", 7: "fields", 8: "rating"}


def test_csv_matches_sequential_reader(spark, sf001):
    from ratelake.plans.ingesting import read_csv_upload

    got = {(r["file_id"], r["line_no"], r["field"], r["value"]) for r in read_csv_upload(spark, sf001).collect()}
    con = duckdb.connect()
    files = con.execute(
        f"SELECT file_id, field_sep FROM '{sf001}/upload_files.parquet' WHERE file_format = 'csv'"
    ).fetchall()
    expected = set()
    for fid, sep in files:
        lines = con.execute(f"SELECT line_no, line FROM '{sf001}/upload_lines.parquet' WHERE file_id = {fid}").fetchall()
        expected |= {(fid,) + c for c in brute_cells(lines, sep)}
    assert got == expected


def test_jsonl_pairs_keep_number_spelling(spark):
    # Made-up JSON lines for the test, with a truncated object and an array.
    lines = [
        (4, 1, '{"uid": 1, "movie": "12", "score": 4.50, "tags": [1, {"a": null}], "ok": true}'),
        (4, 2, '{"uid": 2, "movie": 13, "sco'),
        (4, 3, "[1, 2]"),
        (4, 4, "   "),
        (4, 5, '{"uid": 3, "score": 1e3}'),
    ]
    files = _files(spark, [(4, "d", "ratings", "jsonl", None, "utf-8", "uid", "movie", "score",
                            None, None, None, None)])
    df = spark.createDataFrame(lines, "file_id bigint, line_no bigint, line string")
    got = {(r["line_no"], r["key"], r["value"]) for r in U.read_jsonl_pairs(files, df).collect()}
    assert got == {
        (1, "uid", "1"), (1, "movie", "12"), (1, "score", "4.50"), (1, "tags", '[1,{"a":null}]'),
        (1, "ok", "true"), (5, "uid", "3"), (5, "score", "1e3"),
    }
    reasons = {r["line_no"]: r["reason"] for r in U.typed_ratings(files, df).collect()}
    assert reasons == {1: None, 2: "json", 3: "json", 5: "item"}


def test_jsonl_against_json_module(spark, sf001):
    from ratelake.plans.ingesting import read_jsonl_upload

    got = {(r["file_id"], r["line_no"], r["key"]) for r in read_jsonl_upload(spark, sf001).collect()}
    con = duckdb.connect()
    rows = con.execute(
        f"SELECT DISTINCT l.file_id, l.line_no, l.line FROM '{sf001}/upload_lines.parquet' l "
        f"JOIN '{sf001}/upload_files.parquet' f USING (file_id) WHERE f.file_format = 'jsonl'"
    ).fetchall()
    expected = set()
    for fid, no, line in rows:
        try:
            obj = json.loads(line)
        except ValueError:
            continue
        if isinstance(obj, dict):
            expected |= {(fid, no, k) for k in obj}
    assert got == expected


def test_validation_reasons(spark):
    files = _files(spark, [
        (1, "d", "ratings", "csv", ",", "latin-1", "u", "i", "r", None, None, None, None),
        (2, "d", "catalog", "csv", ",", "latin-1", None, None, None, "id", "name", "g", "|"),
        (3, "d", "ratings", "xlsx", None, "utf-8", "u", "i", "r", None, None, None, None),
        (4, "d", "ratings", "jsonl", None, "utf-8", "u", "i", "r", None, None, None, None),
    ])
    lines = spark.createDataFrame([
        (1, 1, "u,i,r"), (2, 1, "id,title,g"), (3, 1, "anything"), (4, 1, '{"u": 1, "i": 2}'), (4, 2, '{"x'),
    ], "file_id bigint, line_no bigint, line string")
    got = {r["file_id"]: (r["accepted"], r["reason"]) for r in U.validate(files, lines).collect()}
    assert got == {1: (True, None), 2: (False, "missing: name"), 3: (False, "format"), 4: (False, "missing: r")}


@pytest.mark.parametrize("n_lines", [1, 3])
def test_chunked_prefix_across_chunks(spark, monkeypatch, n_lines):
    monkeypatch.setattr(U, "CHUNK_LINES", n_lines)
    lines = [(1, 1, "a,b"), (1, 2, '1,"x'), (1, 3, "y"), (1, 4, 'z",2'), (1, 5, "3,4")]
    files = _files(spark, [(1, "d", "ratings", "csv", ",", "latin-1", "a", "b", "b", None, None, None, None)])
    df = spark.createDataFrame(lines, "file_id bigint, line_no bigint, line string")
    got = {(r["line_no"], r["field"], r["value"]) for r in U.read_csv_fields(files, df).collect()}
    assert got == brute_cells([(n, t) for _, n, t in lines], ",")


def test_record_with_very_many_quoted_fields(spark):
    n = 20_000
    files = spark.createDataFrame([(1, "d", "ratings", "csv", "::", "latin-1", "a", "b", "c", None, None, None, None, dt.datetime(2024, 1, 1))], FILES_SCHEMA)
    line = "::".join(f'"x::{i}"' for i in range(n))
    lines = spark.createDataFrame([(1, 1, "a::b::c"), (1, 2, line)], "file_id bigint, line_no bigint, line string")
    fields = U.csv_records(files, lines).where("line_no = 2").first()["fields"]
    assert len(fields) == n and fields[-1] == f"x::{n - 1}"
