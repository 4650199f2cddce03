from __future__ import annotations

from datetime import datetime, timedelta
from itertools import pairwise
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tests.support import as_tuples, assert_same_rows, create_df
from tundish.sources.csv_files import read_csv, write_csv
from tundish.sources.files import FileSystemClient
from tundish.sources.inputs import read_input
from tundish.sources.lake import MergedTable
from tundish.sources.replay import Replay, split_by_arrival
from tundish.sources.scratch import create_scratch_dir, get_checkpoint_dir


def create_failing_df(spark):
    return spark.range(100).filter(F.assert_true(F.col("id") < 99, "lost").isNull())


def test_csv_round_trip_preserves_values_except_empty_strings(spark, tmp_path):
    texts = [
        " a ",
        "a,b",
        '"',
        '""',
        "\\",
        '\\"',
        "a\nb",
        "a\r\nb",
        "\r",
        "#",
        "NA",
        "null",
        "é😀",
    ]
    rows = [(text, n % 2 == 0) for n, text in enumerate(texts)] + [(None, None)]
    path = str(tmp_path / "csv")
    assert (
        write_csv(
            create_df(spark, "text string, flag boolean", [*rows, ("", True)]), path
        )
        == 15
    )
    actual_df = read_csv(spark, path, {"text": "string", "flag": "boolean"})
    assert_same_rows(actual_df, [*rows, (None, True)])


def test_csv_columns_are_resolved_by_header(spark, tmp_path):
    path = tmp_path / "file.csv"
    path.write_text("extra.note;flag;n\nx;yes;007\n")
    typed_df = read_csv(spark, str(path), {"n": "string", "flag": "boolean"}, ";")
    assert as_tuples(typed_df) == [("x", True, "007")]
    assert as_tuples(read_csv(spark, str(path), separator=";")) == [("x", "yes", 7)]
    with pytest.raises(ValueError, match="lacks the columns absent"):
        read_csv(spark, str(path), {"absent": "string"}, ";")


def test_large_csv_is_split_unless_it_has_multiline_values(spark, tmp_path, configure):
    configure({"spark.sql.files.maxPartitionBytes": "10k"})
    path = tmp_path / "file.csv"
    lines = "".join(f'{n},"a ""b"", c"\n' for n in range(6_000))
    path.write_text(f"n,text\n{lines}")
    df = read_csv(spark, str(path), {"n": "int"})
    assert df.select(F.spark_partition_id()).distinct().count() >= 10
    assert_same_rows(df, [(n, 'a "b", c') for n in range(6_000)])
    path.write_text(f'n,text\n{lines}-1,"two\nlines"\n')
    assert as_tuples(read_csv(spark, str(path), {"n": "int"}))[6_000:] == [
        (-1, "two\nlines")
    ]


def test_reads_csv_directory_with_differing_headers(spark, tmp_path):
    files = {
        "a.csv": "n,flag\n1,yes\n",
        "b [1] 5%.csv": "note,n\nx,2\n",
        "c.csv": "flag,n\nno,3\n",
    }
    for name, text in {**files, "empty.csv": ""}.items():
        (tmp_path / name).write_text(text)
    df = read_csv(
        spark, str(tmp_path), {"n": "int", "flag": "boolean"}, optional=["flag"]
    )
    assert_same_rows(df, [(1, True, None), (2, None, "x"), (3, False, None)])


@pytest.mark.parametrize("lost_move", [2, 3, 4])
def test_table_recovers_from_interrupted_swap(spark, lake, monkeypatch, lost_move):
    table = lake.table("numbers")
    original_move = FileSystemClient.move
    move_calls = []
    table.replace(spark.range(1))

    def fail_nth_move(fs, *paths):
        move_calls.append(paths)
        if len(move_calls) == lost_move:
            raise ConnectionError
        original_move(fs, *paths)

    monkeypatch.setattr(FileSystemClient, "move", fail_nth_move)
    with pytest.raises(ConnectionError):
        table.replace(spark.range(2))
    assert table.read().count() == 2
    table.publish()
    assert spark.read.parquet(table.path).count() == 2
    table.replace(spark.range(3))
    assert spark.read.parquet(table.path, recursiveFileLookup=True).count() == 3


def test_table_does_not_overwrite_unmanaged_directory(spark, lake):
    spark.range(5).write.parquet(lake.path("numbers"))
    with pytest.raises(FileExistsError):
        lake.table("numbers").replace(spark.range(1))
    assert spark.read.parquet(lake.path("numbers")).count() == 5


def test_small_batches_do_not_trigger_compaction(spark, lake):
    table = lake.merged_table("ids", lambda df: df.distinct())
    table.start(spark.range(1_000))
    for offset in range(40):
        table.merge(spark.range(990 + offset, 991 + offset, numPartitions=1))
    table.compact_if_due()
    assert (table.base.current().version, table.read().count()) == (0, 1_030)
    table.merge(spark.range(300))
    table.compact_if_due()
    assert (table.pending(), table.read().count()) == ([], 1_030)


def test_table_can_be_rebuilt_from_itself(spark, lake):
    table = lake.table("numbers")
    with pytest.raises(FileNotFoundError):
        table.read()
    table.replace(spark.range(3))
    for row_count in (6, 12, 24):
        assert table.replace(table.read().union(table.read())) == row_count
    assert table.read().count() == 24


def test_failed_replace_leaves_table_unchanged(spark, lake):
    table = lake.table("numbers")
    for row_count in (1, 2):
        table.replace(spark.range(row_count))
    with pytest.raises(Exception, match="lost"):
        table.replace(create_failing_df(spark))
    assert table.read().count() == 2
    assert table.store(spark.range(3)).count() == 3


def test_batch_log_append_is_idempotent_and_atomic(spark, lake):
    log = lake.batch_log("numbers")
    log.append(spark.range(1), 0)
    with pytest.raises(Exception, match="lost"):
        log.append(create_failing_df(spark), 2)
    assert log.batch_ids() == [0]
    for _ in range(2):
        log.append(spark.range(10), 2)
    assert log.append(spark.range(100)) == 3
    assert log.read().count() == 111
    with pytest.raises(ValueError, match="after a later one"):
        log.append(spark.range(1), 1)


def test_merged_table_is_unchanged_by_compaction_and_retries(spark, lake, monkeypatch):
    monkeypatch.setattr("tundish.sources.lake.COMPACT_BATCHES", 2)
    table = MergedTable(
        lake, "totals", lambda df: df.groupBy("id").agg(F.sum("n").alias("n"))
    )
    for batch_id in (0, 1, 1, 2, 3, 0, 4):
        table.merge(
            spark.range(batch_id + 1).withColumn("n", F.lit(1).cast("long")), batch_id
        )
        table.compact_if_due()
    assert table.base.current().label == 3
    assert_same_rows(table.read(), [(0, 5), (1, 4), (2, 3), (3, 2), (4, 1)])


def test_scratch_dirs_are_unique_and_under_checkpoint_dir(spark):
    assert create_scratch_dir(spark).startswith(get_checkpoint_dir(spark))
    assert create_scratch_dir(spark) != create_scratch_dir(spark)


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    session = SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": "hdfs:///shared"}
    )
    assert get_checkpoint_dir(session) == "hdfs:///shared"
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_split_by_arrival_yields_each_row_once_in_order(spark):
    rows = [(datetime(2025, 3, 9) + timedelta(hours=n),) for n in range(7)]
    batches = split_by_arrival(create_df(spark, "at timestamp_ntz", rows), F.col("at"))
    assert [as_tuples(batch) for batch in batches] == [rows[:3], rows[3:5], rows[5:]]


def test_replay_writes_three_batches_and_rejects_existing_inbox(lake, sample):
    replay = Replay(lake, sample, "payments", arrival="paid_at")
    assert [replay.deliver_next() for _ in range(4)] == [True, True, True, False]
    with pytest.raises(FileExistsError):
        Replay(lake, sample, "payments")


def test_larger_table_is_replayed_in_more_batches(spark, lake, sample, monkeypatch):
    monkeypatch.setattr("tundish.sources.replay.DELIVERY_BYTES", 5000)
    replay = Replay(lake, sample, "payments", arrival="paid_at")
    batch_stats = []
    while replay.deliver_next():
        batch_df = spark.read.parquet(
            lake.path(f"inbox/payments/delivery-{len(batch_stats)}")
        )
        batch_stats.append(
            batch_df.agg(F.min("paid_at"), F.max("paid_at"), F.count("*")).first()
        )
    assert len(batch_stats) > 3
    assert all(earlier[1] < later[0] for earlier, later in pairwise(batch_stats))
    assert (
        sum(stats[2] for stats in batch_stats)
        == read_input(spark, sample, "payments").count()
    )
