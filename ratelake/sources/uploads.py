"""Parsing uploaded CSV and JSON Lines files that arrive as one row per physical line.

Uploads are stored as ``upload_files`` (one row per file with its format,
separator and the names of its role columns) and ``upload_lines`` (file id,
line number, decoded text).  Parsing stays in Spark:

* **CSV records.**  A double quote opens or closes a quoted field, so a line
  continues the previous record exactly when the number of quotes before it
  in its file is odd.  That count is a prefix sum over lines, computed in
  chunks of lines (a window per chunk, then a small prefix over chunk
  totals), so no file ever has to sit in one task.  Lines of a record are
  then glued back with a newline and split on the file's separator where it
  lies outside quotes, by one regular expression.
* **JSON Lines.**  Each line is decoded by a small vectorised Python helper
  that keeps numbers in their JSON spelling; lines that are not objects are
  dropped.
"""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ratelake.functions.expressions import parse_integral, parse_number, text_id
from ratelake.models.model import maybe_broadcast

CHUNK_LINES = 1_000_000
ACCEPTED_FORMATS = ["csv", "jsonl"]
ROLE_COLUMNS = {"ratings": ["user_col", "item_col", "rating_col"], "catalog": ["item_id_col", "name_col"]}


def unique_lines(lines: DataFrame) -> DataFrame:
    """One row per (file_id, line_no); copies of a line collapse."""
    return lines.dropDuplicates(["file_id", "line_no"])


def files_of_format(files: DataFrame, fmt: str) -> DataFrame:
    return files.where(F.col("file_format") == fmt)


def _chunked_prefix(df: DataFrame, value: Column, how: str, name: str, exclusive: bool) -> DataFrame:
    """Running sum or max of ``value`` over each file's lines, in line order.

    Windows are partitioned by (file, chunk of lines); chunk totals get their
    own prefix over the (few) chunks of each file and are joined back.
    """
    df = df.withColumn("_chunk", (F.col("line_no") / F.lit(CHUNK_LINES)).cast("long")).withColumn("_v", value)
    agg = F.sum if how == "sum" else F.max
    frame = (Window.unboundedPreceding, -1) if exclusive else (Window.unboundedPreceding, Window.currentRow)
    w_line = Window.partitionBy("file_id", "_chunk").orderBy("line_no").rowsBetween(*frame)
    local = df.withColumn("_local", agg("_v").over(w_line))
    chunks = df.groupBy("file_id", "_chunk").agg(agg("_v").alias("_tot"))
    w_chunk = Window.partitionBy("file_id").orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    chunks = chunks.select("file_id", "_chunk", agg("_tot").over(w_chunk).alias("_before"))
    joined = local.join(chunks, ["file_id", "_chunk"])
    if how == "sum":
        total = F.coalesce("_before", F.lit(0)) + F.coalesce("_local", F.lit(0))
    else:
        total = F.coalesce(F.greatest("_before", "_local"), F.col("_before"), F.col("_local"))
    return joined.withColumn(name, total).drop("_chunk", "_v", "_local", "_before")


#: Stands for a field separator while a record is cut; private-use characters, which texts don't hold.
FIELD_END = "\uE000\uE001"


def csv_records(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Logical CSV records: (file_id, line_no of the first line, text, fields).

    Blank lines outside quotes are skipped.  ``fields`` are split on the
    file's separator outside quotes, with enclosing quotes removed and doubled
    quotes undone.  Line 1 (the header) is included as a record.
    """
    csv_files = files_of_format(files, "csv").select("file_id", "field_sep")
    n_files = csv_files.count()
    ln = unique_lines(lines).join(maybe_broadcast(csv_files, n_files), "file_id")
    quotes = F.length("line") - F.length(F.regexp_replace("line", '"', ""))
    ln = _chunked_prefix(ln, quotes, "sum", "_q_before", exclusive=True)
    starts = (F.col("_q_before") % 2) == 0
    ln = ln.withColumn("_starts", starts).where(~(F.col("_starts") & (F.trim("line") == "")))
    ln = _chunked_prefix(ln, F.when(F.col("_starts"), F.col("line_no")), "max", "_rec", exclusive=False)
    records = ln.groupBy("file_id", "_rec").agg(
        F.first("field_sep").alias("field_sep"),
        F.array_sort(F.collect_list(F.struct("line_no", "line"))).alias("_parts"),
    )
    text = F.array_join(F.transform("_parts", lambda p: p["line"]), "\n")
    raw = records.select(F.col("file_id"), F.col("_rec").alias("line_no"), text.alias("text"), "field_sep")
    # Cut at the quotes, every other part lies outside them; only separators there end a field.
    outside = lambda part, i: F.when(i % 2 == 0, F.replace(part, F.col("field_sep"), F.lit(FIELD_END))).otherwise(part)
    marked = F.array_join(F.transform(F.split("text", '"', -1), outside), '"')
    return raw.select("file_id", "line_no", "text", F.transform(F.split(marked, FIELD_END, -1), unquote).alias("fields"))


def unquote(value: Column) -> Column:
    """Remove enclosing double quotes and undo doubled quotes inside them."""
    inner = F.substring(value, 2, F.greatest(F.length(value) - 2, F.lit(0)))
    return F.when(value.rlike('(?s)^".*"$') & (F.length(value) >= 2), F.regexp_replace(inner, '""', '"')).otherwise(
        value
    )


def csv_headers(records: DataFrame) -> DataFrame:
    """(file_id, header field list) from each file's line 1."""
    return records.where(F.col("line_no") == 1).select("file_id", F.col("fields").alias("header"))


def csv_data_records(records: DataFrame) -> DataFrame:
    """Data records with their file's header and a fit flag (too many fields or not)."""
    headers = csv_headers(records)
    data = records.where(F.col("line_no") > 1)
    return data.join(headers, "file_id").withColumn(
        "too_long", F.size("fields") > F.size("header")
    )


def read_csv_fields(files: DataFrame, lines: DataFrame) -> DataFrame:
    """(file_id, line_no, field, value) for every kept record and header column.

    Records with more fields than the header are skipped; missing trailing
    fields are null.
    """
    data = csv_data_records(csv_records(files, lines)).where(~F.col("too_long"))
    return data.select(
        "file_id", "line_no",
        F.posexplode("header").alias("pos", "field"), "fields",
    ).select("file_id", "line_no", "field", F.try_element_at("fields", F.col("pos") + 1).alias("value"))


# --- JSON Lines ---------------------------------------------------------------

PAIRS_TYPE = T.ArrayType(T.StructType([T.StructField("key", T.StringType()), T.StructField("value", T.StringType())]))


class _Raw(str):
    """A number kept exactly as it was spelled in the JSON text."""


def _compact(v) -> str:
    if isinstance(v, _Raw):
        return str(v)
    if v is None:
        return "null"
    if v is True:
        return "true"
    if v is False:
        return "false"
    if isinstance(v, str):
        return json.dumps(v, ensure_ascii=False)
    if isinstance(v, list):
        return "[" + ",".join(_compact(x) for x in v) + "]"
    return "{" + ",".join(json.dumps(k, ensure_ascii=False) + ":" + _compact(x) for k, x in v.items()) + "}"


def _value_text(v) -> str:
    if isinstance(v, str) and not isinstance(v, _Raw):
        return v
    return _compact(v)


def object_pairs(text: str):
    """Top-level (key, value text) pairs of a JSON object line, or None; a JSON null has no text."""
    try:
        obj = json.loads(text, parse_float=_Raw, parse_int=_Raw, parse_constant=_Raw)
    except (ValueError, TypeError):
        return None
    if not isinstance(obj, dict):
        return None
    return [{"key": k, "value": None if v is None else _value_text(v)} for k, v in obj.items()]


@F.pandas_udf(PAIRS_TYPE)
def json_pairs(lines: pd.Series) -> pd.Series:
    """Vectorised over Arrow batches: the pairs of each line, None when not an object."""
    return pd.Series([None if t is None else object_pairs(t) for t in lines])


def jsonl_lines(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Non-blank lines of JSON Lines files with their parsed pairs (null when unparseable)."""
    jf = files_of_format(files, "jsonl").select("file_id")
    n = jf.count()
    ln = unique_lines(lines).join(maybe_broadcast(jf, n), "file_id").where(F.trim("line") != "")
    return ln.select("file_id", "line_no", "line", json_pairs("line").alias("pairs"))


def read_jsonl_pairs(files: DataFrame, lines: DataFrame) -> DataFrame:
    """(file_id, line_no, key, value) for every object line and top-level key."""
    parsed = jsonl_lines(files, lines).where(F.col("pairs").isNotNull())
    return parsed.select("file_id", "line_no", F.explode("pairs").alias("p")).select(
        "file_id", "line_no", F.col("p.key").alias("key"), F.coalesce("p.value", F.lit("null")).alias("value")
    )


# --- validation and typed ingest ----------------------------------------------


class Parsed:
    """CSV records and JSON lines of an upload batch, parsed once and cached."""

    def __init__(self, files: DataFrame, lines: DataFrame):
        self.files = files
        self.csv = csv_records(files, lines).persist()
        self.json = jsonl_lines(files, lines).persist()

    def release(self) -> None:
        self.csv.unpersist()
        self.json.unpersist()


def file_columns(parsed: Parsed) -> DataFrame:
    """(file_id, columns): a CSV file's header fields, a JSONL file's union of keys."""
    csv_cols = csv_headers(parsed.csv).select("file_id", F.col("header").alias("columns"))
    pairs = parsed.json.where(F.col("pairs").isNotNull()).select("file_id", F.explode("pairs").alias("p"))
    json_cols = pairs.groupBy("file_id").agg(F.collect_set("p.key").alias("columns"))
    return csv_cols.unionByName(json_cols)


def required_roles(files: DataFrame) -> Column:
    """Role column names a file must have, in role order."""
    return (
        F.when(F.col("kind") == "ratings", F.array(*[F.col(c) for c in ROLE_COLUMNS["ratings"]]))
        .when(F.col("kind") == "catalog", F.array(*[F.col(c) for c in ROLE_COLUMNS["catalog"]]))
        .otherwise(F.array().cast("array<string>"))
    )


def validate(files: DataFrame, lines: DataFrame, parsed: Parsed | None = None) -> DataFrame:
    """(file_id, accepted, reason) for every upload file."""
    parsed = parsed or Parsed(files, lines)
    cols = file_columns(parsed)
    joined = files.join(cols, "file_id", "left").withColumn("_req", required_roles(files))
    missing = F.filter(
        "_req", lambda r: r.isNull() | ~F.coalesce(F.array_contains(F.coalesce("columns", F.array().cast(
            "array<string>")), r), F.lit(False))
    )
    reason = F.when(~F.coalesce(F.col("file_format").isin(*ACCEPTED_FORMATS), F.lit(False)), F.lit("format")).when(
        F.size(missing) > 0, F.concat(F.lit("missing: "), F.array_join(missing, ", ", "None"))
    )
    return joined.select("file_id", reason.isNull().alias("accepted"), reason.alias("reason"))


def _field(names: Column, values: Column, role: Column) -> Column:
    pos = F.array_position(names, role)
    return F.when(pos > 0, F.try_element_at(values, pos.cast("int")))


def role_records(files: DataFrame, lines: DataFrame, kind: str, roles: list[str],
                 parsed: Parsed | None = None) -> DataFrame:
    """Records of the accepted files of one kind with the raw text of each role.

    Returns (file_id, dataset, line_no, problem, <role>...) where ``problem``
    is null for a well-formed record, else 'fields' (too many) or 'json'.
    """
    parsed = parsed or Parsed(files, lines)
    verdict = validate(files, lines, parsed)
    ok = files.where(F.col("kind") == kind).join(verdict.where("accepted"), "file_id").drop("accepted", "reason")
    n_ok = ok.count()
    ok = maybe_broadcast(ok, n_ok)
    csv = csv_data_records(parsed.csv).join(ok, "file_id")
    csv_rows = csv.select(
        "file_id", "dataset", "line_no",
        F.when(F.col("too_long"), F.lit("fields")).alias("problem"),
        *[F.when(~F.col("too_long"), _field(F.col("header"), F.col("fields"), F.col(r))).alias(r) for r in roles],
    )
    js = parsed.json.join(ok, "file_id")
    mapped = F.map_from_entries("pairs")
    json_rows = js.select(
        "file_id", "dataset", "line_no",
        F.when(F.col("pairs").isNull(), F.lit("json")).alias("problem"),
        *[F.when(F.col("pairs").isNotNull(), F.try_element_at(mapped, F.col(r))).alias(r) for r in roles],
    )
    return csv_rows.unionByName(json_rows)


def typed_ratings(files: DataFrame, lines: DataFrame, parsed: Parsed | None = None, text_ids: bool = False) -> DataFrame:
    """Rating records of accepted files, typed, with a reason when unusable.

    Ids are whole numbers, or any text with ``text_ids``.
    """
    read_id = text_id if text_ids else parse_integral
    recs = role_records(files, lines, "ratings", ["user_col", "item_col", "rating_col"], parsed)
    typed = recs.select(
        "file_id", "dataset", "line_no", "problem",
        read_id(F.col("user_col")).alias("user_id"),
        read_id(F.col("item_col")).alias("item_id"),
        parse_number(F.col("rating_col")).alias("rating"),
    )
    reason = (
        F.when(F.col("problem").isNotNull(), F.col("problem"))
        .when(F.col("user_id").isNull(), "user")
        .when(F.col("item_id").isNull(), "item")
        .when(F.col("rating").isNull(), "rating")
    )
    return typed.withColumn("reason", reason)


def typed_catalog(files: DataFrame, lines: DataFrame, parsed: Parsed | None = None, text_ids: bool = False) -> DataFrame:
    """Catalog records of accepted files: item id, name, raw genre field and genre list."""
    read_id = text_id if text_ids else parse_integral
    recs = role_records(files, lines, "catalog", ["item_id_col", "name_col", "genre_col"], parsed)
    sep = files.select("file_id", "genre_sep")
    recs = recs.join(sep, "file_id")
    genre = F.col("genre_col")
    tokens = F.when(genre.isNull() | (genre == ""), F.lit(None)).when(
        F.col("genre_sep").isNull(), F.array(genre)
    ).otherwise(F.split(genre, F.concat(F.lit("\\Q"), F.col("genre_sep"), F.lit("\\E")), -1))
    typed = recs.select(
        "file_id", "dataset", "line_no", "problem",
        read_id(F.col("item_id_col")).alias("item_id"),
        F.col("name_col").alias("name"),
        F.when(~(genre.isNull() | (genre == "")), genre).alias("genre_text"),
        tokens.alias("genres"),
    )
    reason = F.when(F.col("problem").isNotNull(), F.col("problem")).when(F.col("item_id").isNull(), "item")
    return typed.withColumn("reason", reason)


def catalog_items(typed: DataFrame) -> DataFrame:
    """One row per (dataset, item_id): least by (name, genre field), nulls last."""
    key = F.struct(
        F.col("name").isNull().alias("n0"), F.col("name").alias("name"),
        F.col("genre_text").isNull().alias("g0"), F.col("genre_text").alias("genre_text"),
        F.col("genres").alias("genres"),
    )
    return (
        typed.where(F.col("reason").isNull())
        .groupBy("dataset", "item_id")
        .agg(F.min(key).alias("m"))
        .select("dataset", "item_id", "m.name", "m.genres")
    )

