"""Tests for stored tables and exports: idempotency, failed writes and the shared directory."""

from concurrent.futures import ThreadPoolExecutor
from itertools import compress
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from shelfspark.sinks import tables
from shelfspark.sinks.exports import export_csv
from shelfspark.sinks.tables import KeyedTable, StoredTable
from shelfspark.sinks.workspace import (
    try_claim_dir,
    exists,
    materialize,
    materialize_step,
    get_shared_folder,
)
from tests.support import create_df, collect_sorted, written_text

SCHEMA = "name string, amount int"


def make_stub_session(master: str, checkpoint_dir: str | None) -> SimpleNamespace:
    context = SimpleNamespace(master=master, folder=None)
    context.getCheckpointDir = lambda: context.folder
    context.setCheckpointDir = lambda path: setattr(context, "folder", path)
    return SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": checkpoint_dir}
    )


def test_failed_write_preserves_previous_version(spark, out_dir):
    table = StoredTable(spark, out_dir, SCHEMA)
    assert collect_sorted(table.read()) == []
    table.replace(create_df(spark, [("a", 1)], SCHEMA))
    with pytest.raises(Exception, match="power cut"):
        table.replace(
            table.read().withColumn("name", F.raise_error("power cut").cast("string"))
        )
    assert collect_sorted(table.read()) == [("a", 1)]

    table.replace(table.read().withColumn("amount", F.col("amount") + 1))
    assert collect_sorted(table.read()) == [("a", 2)]
    assert len(table.versions.superseded()) == 2


def test_concurrent_writes_have_no_lost_updates(spark, out_dir):
    def increment(current_df):
        initial_df = create_df(spark, [("a", 1)], SCHEMA)
        return (
            initial_df
            if current_df is None
            else current_df.withColumn("amount", F.col("amount") + 1)
        )

    counter, journal = (
        StoredTable(spark, f"{out_dir}/{name}", SCHEMA) for name in "ab"
    )
    with ThreadPoolExecutor(6) as pool:
        amounts = list(
            pool.map(lambda _: counter.revise(increment).first().amount, range(6))
        )
        list(
            pool.map(
                lambda amount: journal.append(
                    create_df(spark, [("a", amount)], SCHEMA)
                ),
                amounts,
            )
        )
    assert sorted(amounts) == [1, 2, 3, 4, 5, 6] and collect_sorted(counter.read()) == [
        ("a", 6)
    ]
    assert collect_sorted(journal.read()) == [("a", amount) for amount in range(1, 7)]


def test_exactly_one_concurrent_claim_succeeds_per_directory(spark, out_dir):
    paths = [f"{out_dir}/{i // 8}" for i in range(160)]
    with ThreadPoolExecutor(8) as pool:
        claimed = list(pool.map(lambda path: try_claim_dir(spark, path), paths))
    assert sorted(compress(paths, claimed)) == sorted(set(paths))


def test_files_without_success_marker_are_ignored(spark, out_dir):
    table = StoredTable(spark, out_dir, SCHEMA)
    table.append_batch(create_df(spark, [("a", 1)], SCHEMA), 0)
    (Path(table.versions.current()[0]) / "_SUCCESS").unlink()
    assert collect_sorted(table.read()) == []
    table.append_batch(create_df(spark, [("a", 1)], SCHEMA), 0)
    assert collect_sorted(table.read()) == [("a", 1)]


def test_append_batch_is_idempotent_per_batch_id(spark, out_dir):
    table = StoredTable(spark, out_dir, SCHEMA, partition_by=["name"])
    batch_df = create_df(spark, [("007", 1)], SCHEMA)
    for batch_id in (1, 1, 11):
        assert collect_sorted(table.append_batch(batch_df, batch_id)) == [("007", 1)]
    assert collect_sorted(table.read()) == [("007", 1), ("007", 1)]


def test_upsert_keeps_latest_row_per_key_after_compaction(spark, out_dir, monkeypatch):
    monkeypatch.setattr(tables, "MAX_LIVE_VERSIONS", 2)
    table = KeyedTable(spark, out_dir, SCHEMA, key=["name"])
    for rows in (
        [("a", 1), ("b", 1), (None, 1)],
        [("a", None)],
        [(None, 3)],
        [("c", 4)],
    ):
        table.upsert(create_df(spark, rows, SCHEMA))
    assert collect_sorted(table.read()) == [("a", None), ("b", 1), ("c", 4), (None, 3)]
    assert len(table.versions.current()) == 2


def test_compaction_rewrites_only_upserted_rows(spark, out_dir, monkeypatch):
    monkeypatch.setattr(tables, "MAX_LIVE_VERSIONS", 1)
    table = KeyedTable(spark, out_dir, SCHEMA, key=["name"])
    table.replace(create_df(spark, [("a", 1), ("old", 1)], SCHEMA))
    for amount in (2, 3):
        table.upsert(create_df(spark, [("a", amount)], SCHEMA))
    _, compacted_path = table.versions.current()
    assert collect_sorted(spark.read.parquet(compacted_path)) == [("a", 3)]
    assert collect_sorted(table.read()) == [("a", 3), ("old", 1)]


def test_empty_csv_export_includes_header(spark, out_dir):
    assert (
        written_text(export_csv(create_df(spark, [], SCHEMA), out_dir))
        == "name,amount\n"
    )


def test_materialize_writes_to_shared_directory(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(
        get_shared_folder(spark).removeprefix("file:") in path for path in files
    )


def test_materialize_step_deletes_only_its_own_intermediate_tables(spark):
    def step():
        intermediate_dfs.append(materialize(input_df.where("id > 0")))
        return intermediate_dfs[0].where("id < 2")

    input_df = materialize(spark.range(3))
    intermediate_dfs = []
    assert collect_sorted(materialize_step(step)) == [(1,)] and input_df.count() == 3
    assert not any(exists(spark, path) for path in intermediate_dfs[0].inputFiles())


def test_checkpoint_dir_is_required_outside_local_mode():
    assert (
        get_shared_folder(make_stub_session("yarn", "hdfs:///shared"))
        == "hdfs:///shared"
    )
    assert Path(get_shared_folder(make_stub_session("local[2]", None))).is_dir()
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(make_stub_session("yarn", None))
