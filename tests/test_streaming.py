"""Streaming results must not depend on micro-batch boundaries, duplicate deliveries, crashes or restarts."""

from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from reviewloom.queries import streams_sql
from reviewloom.sources.dataset import SCHEMAS
from reviewloom.sources.storage import OutputFolder
from reviewloom.streaming.batch_table import BatchTable, make_sum_merge
from reviewloom.streaming.feed import read_feed
from reviewloom.streaming.messages import Mentions
from reviewloom.streaming.reviews import DailySentiment
from tests.odd_tables import EDGE_CASE_TABLES, START
from tests.support import (
    make_arrow_table,
    assert_same_rows,
    make_df,
    to_sorted_rows,
    run_sql,
)


def write_feed_batch(feed_dir, batch_id, messages):
    feed_dir.mkdir(exist_ok=True)
    pq.write_table(
        make_arrow_table(messages, SCHEMAS["review_feed"]),
        feed_dir / f"{batch_id}.parquet",
    )


def test_mentions_resume_from_checkpoint_after_crash(spark, odd, output, tmp_path):
    job = Mentions(output)
    feed_dir = tmp_path / "inbox"
    messages = EDGE_CASE_TABLES["review_feed"]
    write_feed_batch(feed_dir, 0, messages[0::3])
    write_feed_batch(feed_dir, 1, messages[1::3])
    job.catch_up(read_feed(spark, str(feed_dir), files_per_batch=1))
    # Simulate a crash after the second batch is written but before it is recorded in the commit log.
    for filename in ("1", ".1.crc"):
        Path(output.path("progress"), "commits", filename).unlink(
            missing_ok=filename != "1"
        )
    write_feed_batch(feed_dir, 2, messages[2::3])
    result_df = job.catch_up(read_feed(spark, str(feed_dir), files_per_batch=1))
    assert_same_rows(result_df, run_sql(odd.folder, streams_sql.MESSAGE_MENTIONS))


def test_daily_sentiment_processes_batches_incrementally(
    spark, output, tmp_path, monkeypatch
):
    def make_message(message_id, review_id, rating):
        return (
            message_id,
            review_id,
            1,
            "toys",
            rating,
            "text",
            START + timedelta(days=review_id),
            START,
        )

    job = DailySentiment(output)
    feed_dir = tmp_path / "inbox"
    files_read = []
    original_write = OutputFolder.write
    write_feed_batch(feed_dir, 0, [make_message(i, i, "5") for i in range(300)])
    job.catch_up(read_feed(spark, str(feed_dir)))

    monkeypatch.setattr(
        OutputFolder,
        "write",
        lambda *args: files_read.extend(args[2].inputFiles()) or original_write(*args),
    )
    write_feed_batch(feed_dir, 1, [make_message(300, 7, "1"), make_message(8, 8, "5")])
    query = job.start(read_feed(spark, str(feed_dir)))
    query.awaitTermination()
    [state_metrics] = query.lastProgress.stateOperators
    assert (state_metrics.numRowsUpdated, state_metrics.numRowsTotal, files_read) == (
        1,
        300,
        [],
    )
    assert to_sorted_rows(job.counts.rows_before(2, 1).select("sentiment", "n")) == [
        ("Negative", 1),
        ("Positive", -1),
    ]


def test_batch_table_compacts_folders_and_ignores_replayed_and_uncommitted_batches(
    spark, output, tmp_path, monkeypatch
):
    monkeypatch.setattr("reviewloom.streaming.batch_table.FAN_IN", 2)
    schema = "word string, n bigint"
    table = BatchTable(output, schema, make_sum_merge(["word"], "n"))
    assert to_sorted_rows(table.read()) == []
    for batch_id, delta in [
        (0, 1),
        (1, 1),
        (2, 0),
        (3, -2),
        (3, -2),
        (4, 0),
        (5, 0),
        (6, 0),
    ]:
        table.write(make_df(spark, [("kept", 1), ("gone", delta)], schema), batch_id)
    uncommitted_dir = tmp_path / "output" / "batch-000000007"
    uncommitted_dir.mkdir()
    pq.write_table(
        make_arrow_table([("partial", 1)], schema), uncommitted_dir / "part.parquet"
    )
    assert to_sorted_rows(table.read()) == [("kept", 7)]
    assert to_sorted_rows(table.rows_before(7)) == [
        ("kept", 1),
        ("kept", 2),
        ("kept", 4),
    ]


def test_missing_feed_raises_descriptive_error(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="No review feed found"):
        read_feed(spark, str(tmp_path / "nowhere"))
