"""Typed ingest of uploads against a sequential reading of the same files."""

from __future__ import annotations

import json
import math

import duckdb

from ratelake.plans import ingesting
from tests.test_uploads import brute_csv


def _num(text):
    if text is None:
        return None
    try:
        v = float(str(text).strip())
    except ValueError:
        return None
    return v if math.isfinite(v) else None


def _int(text):
    v = _num(text)
    return int(v) if v is not None and v == math.floor(v) else None


def _files(data_dir, kind):
    con = duckdb.connect()
    files = con.execute(
        f"SELECT file_id, dataset, file_format, field_sep, user_col, item_col, rating_col, item_id_col, name_col, "
        f"genre_col, genre_sep FROM '{data_dir}/upload_files.parquet' WHERE kind = '{kind}'"
    ).fetchall()
    out = []
    for f in files:
        lines = con.execute(
            f"SELECT DISTINCT line_no, line FROM '{data_dir}/upload_lines.parquet' WHERE file_id = {f[0]}"
        ).fetchall()
        out.append((f, sorted(lines)))
    return out


def _records(fmt, sep, lines):
    """(line_no, dict of column -> text) for well-formed records, plus the file's columns."""
    if fmt == "csv":
        recs = brute_csv(lines, sep)
        header = recs[0][1]
        good = [(no, dict(zip(header, fields))) for no, fields in recs[1:] if len(fields) <= len(header)]
        return good, set(header)
    good, cols = [], set()
    for no, line in lines:
        if not line.strip():
            continue
        try:
            obj = json.loads(line, parse_float=str, parse_int=str)
        except ValueError:
            continue
        if isinstance(obj, dict):
            cols |= set(obj)
            good.append((no, {k: v if isinstance(v, str) else None for k, v in obj.items()}))
    return good, cols


def test_rating_ingest_matches_sequential_reading(spark, sf001):
    got = {tuple(r) for r in ingesting.ingest_rating_files(spark, sf001).collect()}
    expected = set()
    for f, lines in _files(sf001, "ratings"):
        fid, _, fmt, sep, ucol, icol, rcol = f[:7]
        if fmt not in ("csv", "jsonl"):
            continue
        recs, cols = _records(fmt, sep, lines)
        if not {ucol, icol, rcol} <= cols:
            continue
        for no, rec in recs:
            u, i, r = _int(rec.get(ucol)), _int(rec.get(icol)), _num(rec.get(rcol))
            if None not in (u, i, r):
                expected.add((fid, no, u, i, r))
    assert got == expected


def test_catalog_ingest_matches_sequential_reading(spark, sf001):
    got = {(r["dataset"], r["item_id"]): (r["name"], None if r["genres"] is None else tuple(r["genres"]))
           for r in ingesting.ingest_catalog_files(spark, sf001).collect()}
    best: dict = {}
    for f, lines in _files(sf001, "catalog"):
        fid, dataset, fmt, sep = f[:4]
        id_col, name_col, genre_col, genre_sep = f[7:11]
        if fmt not in ("csv", "jsonl"):
            continue
        recs, cols = _records(fmt, sep, lines)
        if not {id_col, name_col} <= cols:
            continue
        for _, rec in recs:
            item = _int(rec.get(id_col))
            if item is None:
                continue
            name = rec.get(name_col)
            genre = rec.get(genre_col) if genre_col else None
            genre = genre if genre else None
            key = (name is None, name or "", genre is None, genre or "")
            tokens = None if genre is None else tuple(genre.split(genre_sep) if genre_sep else [genre])
            cur = best.get((dataset, item))
            if cur is None or _utf8(key) < _utf8(cur[0]):
                best[(dataset, item)] = (key, (name, tokens))
    assert got == {k: v[1] for k, v in best.items()}


def _utf8(key):
    return tuple(x.encode("utf-8") if isinstance(x, str) else x for x in key)


def test_validation_matches_sequential_reading(spark, sf001):
    got = {r["file_id"]: (r["accepted"], r["reason"]) for r in ingesting.validate_upload(spark, sf001).collect()}
    expected = {}
    for kind, roles in (("ratings", (4, 5, 6)), ("catalog", (7, 8))):
        for f, lines in _files(sf001, kind):
            fid, fmt, sep = f[0], f[2], f[3]
            if fmt not in ("csv", "jsonl"):
                expected[fid] = (False, "format")
                continue
            _, cols = _records(fmt, sep, lines) if fmt == "jsonl" else (None, set(brute_csv(lines, sep)[0][1]))
            missing = [f[k] for k in roles if f[k] not in cols]
            expected[fid] = (True, None) if not missing else (False, "missing: " + ", ".join(missing))
    assert got == expected
