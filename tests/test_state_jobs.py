"""Jobs that keep state: resumable fits, idempotent merges, incremental loads, streams, the store."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest

from ratelake.models.model import parameter_rows, predict
from ratelake.plans import  recommending
from ratelake.sources import store
from ratelake.streaming import jobs as streams
from tests.helpers import assert_same, sql_frame


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: tuple((x is None, str(x)) for x in r))


def _close(a, b, tol=1e-9):
    assert len(a) == len(b)
    for x, y in zip(a, b):
        for u, v in zip(x, y):
            if isinstance(u, float):
                assert abs(u - v) <= tol, (x, y)
            else:
                assert u == v, (x, y)


def test_saved_model_scores_like_the_original(spark, sf0001):
    root = tempfile.mkdtemp()
    fitted = recommending.fit_on_base(spark, sf0001)
    store.save_model(fitted.model, root, "main")
    store.save_model(fitted.model, root, "main")
    loaded = store.load_model(spark, root, "main", "als")
    pairs = fitted.base.select("user_id", "item_id").distinct()
    a = _rows(predict(fitted.model, pairs))
    b = _rows(predict(loaded, pairs))
    assert a == b
    assert _rows(parameter_rows(loaded)) == _rows(parameter_rows(fitted.model))


def test_csv_export_round_trip_keeps_odd_text(spark):
    # Made-up titles for the test: separators, quotes, a line break, padding,
    # an empty string, a null and non-Latin text.
    rows = [
        (1, 10, 4.0, 'A, "quoted" title', "Drama|Comedy"),
        (2, 11, 3.5, "two\nlines", None),
        (3, 12, 2.0, "  padded  ", ""),
        (4, 13, 1.0, None, "Action"),
        (5, 14, 5.0, "Café 夜の庭", "Short"),
    ]
    schema = "user_id bigint, item_id bigint, rating double, name string, genre string"
    df = spark.createDataFrame(rows, schema)
    path = os.path.join(tempfile.mkdtemp(), "out")
    store.write_csv(df, path)
    back = store.read_csv(spark, path, schema)
    assert _rows(back) == _rows(df)
    with open([os.path.join(path, f) for f in os.listdir(path) if f.endswith(".csv")][0], encoding="utf-8") as fh:
        assert fh.readline().strip() == "user_id,item_id,rating,name,genre"


def test_csv_files_do_not_grow_with_the_data(spark):
    path = os.path.join(tempfile.mkdtemp(), "out")
    store.write_csv(spark.range(1000).coalesce(1), path, rows_per_file=300)
    files = [f for f in os.listdir(path) if f.endswith(".csv")]
    assert len(files) == 4
    assert sorted(r["id"] for r in store.read_csv(spark, path, "id long").collect()) == list(range(1000))


def test_streams_restart_without_double_counting(spark):
    folder = tempfile.mkdtemp(prefix="stream-in-")
    schema = "user_id bigint, item_id bigint, rating double, rated_at timestamp, loaded_at timestamp, source string"
    t = dt.datetime(2024, 1, 1)
    # Made-up ratings for the test, including a NaN rating and a null user.
    first = [(1, 1, 4.0, t, t, "web"), (1, 2, 3.0, t, t, "web"), (2, 1, 4.0, t, t, "api"),
             (None, 3, 2.0, t, t, "web"), (3, 3, float("nan"), t, t, "web")]
    second = [(1, 3, 4.0, t, t, "web"), (2, 2, 1.5, t, t, "web"), (4, 1, 4.0, t, t, "web")]
    spark.createDataFrame(first, schema).coalesce(1).write.parquet(f"{folder}/ratings.parquet")
    out, out2 = tempfile.mkdtemp(), tempfile.mkdtemp()
    counts = streams.streaming_rating_counts(spark, folder, out=out)
    assert sorted(tuple(r) for r in counts.collect()) == [(3.0, 1), (4.0, 2)]
    buckets = {r["bucket"]: r["n_users"] for r in streams.streaming_user_degree_buckets(spark, folder, out=out2).collect()}
    assert buckets[0] == 2 and sum(buckets.values()) == 2
    # A new load arrives as another file; the restarted streams add only it.
    spark.createDataFrame(second, schema).coalesce(1).write.mode("append").parquet(f"{folder}/ratings.parquet")
    counts = streams.streaming_rating_counts(spark, folder, out=out)
    assert sorted(tuple(r) for r in counts.collect()) == [(1.5, 1), (3.0, 1), (4.0, 4)]
    buckets = {r["bucket"]: r["n_users"] for r in
               streams.streaming_user_degree_buckets(spark, folder, out=out2).collect()}
    assert buckets[0] == 2 and buckets[1] == 1 and sum(buckets.values()) == 3


def test_stream_buckets_match_batch(spark, sf001):
    got = streams.streaming_user_degree_buckets(spark, sf001)
    assert_same(got, sql_frame(sf001, streams.STREAMING_USER_DEGREE_BUCKETS_SQL))


@pytest.mark.parametrize("name", ["streaming_rating_counts", "streaming_clean_submissions"])
def test_streams_match_batch(spark, sf001, name):
    job = getattr(streams, name)
    sql = getattr(streams, name.upper() + "_SQL")
    assert_same(job(spark, sf001), sql_frame(sf001, sql))


def test_clean_submissions_stream_updates_with_later_seq(spark):
    folder = tempfile.mkdtemp(prefix="stream-form-")
    t = dt.datetime(2024, 1, 1)
    schema = ("submission_id bigint, user_id bigint, seq int, item_id string, item_name string, genres string, "
              "rating string, submitted_at timestamp")
    rschema = "user_id bigint, item_id bigint, rating double, rated_at timestamp, loaded_at timestamp, source string"
    # Made-up ratings and form entries for the test.
    spark.createDataFrame([(1, 1, 0.5, t, t, "web"), (1, 2, 5.0, t, t, "web")], rschema).coalesce(1).write.parquet(
        f"{folder}/ratings.parquet")
    first = [(1, 900, 0, "10", "A", None, "4.0", t), (1, 900, 1, "11", "B", None, "3.5", t),
             (2, 901, 0, " 12 ", "C", None, "2.0", t)]
    later = [(1, 900, 2, "10", "A", None, "0.0", t), (2, 901, 1, "12.0", "C", None, "4.5", t),
             (2, 901, 2, "13", "D", None, "four", t)]
    spark.createDataFrame(first, schema).coalesce(1).write.parquet(f"{folder}/submitted_ratings.parquet")
    out = tempfile.mkdtemp()
    got = {(r["submission_id"], r["item_id"]): r["rating"] for r in streams.streaming_clean_submissions(spark, folder, out=out).collect()}
    assert got == {(1, 10): 4.0, (1, 11): 3.5, (2, 12): 2.0}
    spark.createDataFrame(later, schema).coalesce(1).write.mode("append").parquet(f"{folder}/submitted_ratings.parquet")
    got = {(r["submission_id"], r["item_id"]): r["rating"] for r in streams.streaming_clean_submissions(spark, folder, out=out).collect()}
    assert got == {(1, 11): 3.5, (2, 12): 4.5}


def test_compacted_change_log_reads_the_same(spark, sf001):
    out = tempfile.mkdtemp(prefix="stream-clean-")
    before = _rows(streams.streaming_clean_submissions(spark, sf001, out=out))
    entries = _rows(streams.current_entries(spark, out))
    streams.compact_changes(spark, out)
    assert _rows(streams.current_entries(spark, out)) == entries
    streams.compact_changes(spark, out)
    assert _rows(streams.current_entries(spark, out)) == entries
    assert before == _rows(streams.streaming_clean_submissions(spark, sf001, out=out))


def test_replayed_stream_batch_counts_once(spark, sf0001):
    out = tempfile.mkdtemp()
    before = _rows(streams.streaming_user_degree_buckets(spark, sf0001, out=out))
    commits = f"{out}/_checkpoint/commits"
    last = max((f for f in os.listdir(commits) if f.isdigit()), key=int)
    # As after a stop between writing a batch and committing it.
    for name in (last, f".{last}.crc"):
        os.remove(f"{commits}/{name}")
    assert _rows(streams.streaming_user_degree_buckets(spark, sf0001, out=out)) == before
