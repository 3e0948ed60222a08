"""Tests for table sinks: upserts, partition overwrites and recovery from interrupted writes."""

from __future__ import annotations

from pathlib import Path

import pytest

from marginpost.folders import Folder
from marginpost.scale.tuning import TABLE_BUCKETS
from marginpost.sinks.tables import Table
from marginpost.sinks.versions import VersionedTable
from tests.builders import values


@pytest.fixture
def table(spark, output) -> Table:
    partitioned_table = Table(output / "table", ("part",))
    partitioned_table.replace(
        rows(spark, ("a", 1, "old"), ("a", 2, "old"), ("b", 3, "old"), ("c", 4, "old"))
    )
    return partitioned_table


def rows(spark, *records):
    return spark.createDataFrame(list(records), "part string, id long, text string")


def keys(spark, *records):
    return spark.createDataFrame(list(records), "part string, id long")


def list_partition_files(table: Table, partition_value: str) -> set[Path]:
    return set(Path(table.folder.path, f"part={partition_value}").glob("*.parquet"))


def test_upsert_rewrites_only_affected_partitions(spark, table):
    original_files = list_partition_files(table, "c")
    table.upsert(
        rows(spark, ("a", 1, "new"), ("d", 5, "new")),
        keys(spark, ("a", 1), ("b", 3), ("d", 5)),
    )
    assert values(table.read(), "id", "text") == [
        (1, "new"),
        (2, "old"),
        (4, "old"),
        (5, "new"),
    ]
    assert list_partition_files(table, "c") == original_files
    assert not list(Path(table.folder.path).glob("_change*"))


def test_replace_partitions_clears_all_target_partitions(spark, table):
    partitions_df = keys(spark, ("a", 0), ("b", 0)).select("part")
    table.replace_partitions(rows(spark, ("a", 9, "new")), covering=partitions_df)
    assert values(table.read(), "part", "id") == [("a", 9), ("c", 4)]
    assert values(spark.read.parquet(table.folder.path), "part", "id") == [
        ("a", 9),
        ("c", 4),
    ]


def test_replace_partitions_does_not_scan_other_partitions(spark, table):
    # This deliberately corrupt file would fail any scan of partition c.
    Path(table.folder.path, "part=c", "damaged.parquet").write_bytes(b"no Parquet file")
    partitions_df = keys(spark, ("a", 0), ("b", 0), ("absent", 0), (None, 0)).select(
        "part"
    )
    table.replace_partitions(rows(spark, ("a", 9, "new")), covering=partitions_df)
    assert values(table.read().filter("part != 'c'"), "part", "id") == [("a", 9)]


def test_replace_partitions_clears_partitions_with_special_characters(spark, output):
    partition_values = [
        "".join(map(chr, range(start, start + 32))) for start in (1, 33, 65, 96)
    ]
    table = Table(output / "table", ("part",))
    initial_df = rows(spark, *((value, 1, "old") for value in partition_values))
    table.replace(initial_df)
    table.replace_partitions(rows(spark), covering=initial_df.select("part"))
    assert table.read().isEmpty()


def test_upsert_clears_escaped_partition_for_plain_parquet_reader(spark, tmp_path):
    table = Table(Folder(spark, f"{tmp_path}/a b%20+c/table"), ("part",))
    table.replace(rows(spark, ("x/y: 100% +", 1, "old")))
    table.upsert(rows(spark), keys(spark, ("x/y: 100% +", 1)))
    assert spark.read.parquet(table.folder.path).count() == 0


def test_next_write_recovers_interrupted_upsert(spark, table, monkeypatch):
    def delete_partition_and_interrupt(*_):
        for file in list_partition_files(table, "a"):
            file.unlink()
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(Table, "_save", delete_partition_and_interrupt)
        table.upsert(rows(spark, ("a", 1, "new")), keys(spark, ("a", 1)))

    table.upsert(rows(spark, ("b", 3, "new")), keys(spark, ("b", 3)))
    assert values(table.read(), "id", "text") == [
        (1, "new"),
        (2, "old"),
        (3, "new"),
        (4, "old"),
    ]


def test_bucket_count_is_preserved_when_config_changes(spark, output):
    Table(output, bucket_by="id").replace(spark.range(50))
    session = spark.newSession()
    session.conf.set(TABLE_BUCKETS.setting, "7")
    reopened = Table(Folder(session, output.path), bucket_by="id")
    reopened.upsert(session.range(45, 55), session.range(45, 55))
    assert values(reopened.read(), "id") == [(n,) for n in range(55)]
    assert [values(reopened.lookup(n), "id") for n in (3, 54, 99)] == [
        [(3,)],
        [(54,)],
        [],
    ]


def test_replace_does_not_overwrite_unmanaged_directory(spark, tmp_path):
    (tmp_path / "lines").mkdir()
    (tmp_path / "lines" / "precious.txt").write_text("keep me")
    with pytest.raises(FileExistsError):
        Table(Folder(spark, str(tmp_path)) / "lines").replace(spark.range(1))
    assert (tmp_path / "lines" / "precious.txt").read_text() == "keep me"


def test_reading_uncommitted_table_raises(output):
    with pytest.raises(FileNotFoundError, match="No finished table"):
        Table(output).read()


def get_parquet_file_sizes(folder: Folder) -> dict[Path, int]:
    return {path: path.stat().st_size for path in Path(folder.path).rglob("*.parquet")}


def test_compaction_preserves_upserts_without_rewriting_base_layer(spark, output):
    table = VersionedTable(output, ("id",))
    table.upsert(
        spark.range(20_000).selectExpr("'' AS part", "id", "md5(string(id)) AS text")
    )
    base_file_sizes, expected = get_parquet_file_sizes(output), dict(
        values(table.read(), "id", "text")
    )
    for step in range(9):
        table.upsert(
            rows(spark, ("", step % 4, f"step {step}")), spark.range(step, step + 2)
        )
        expected = {
            n: text for n, text in expected.items() if n not in (step, step + 1)
        }
        expected[step % 4] = f"step {step}"
    assert values(table.read(), "id", "text") == sorted(expected.items())
    for keys_df in (spark.range(12), spark.range(300)):
        assert values(table.read_for(keys_df), "id")[:5] == [
            (0,),
            (1,),
            (2,),
            (3,),
            (10,),
        ]
    assert base_file_sizes.items() <= get_parquet_file_sizes(output).items()
    assert len({Path(uri).parent for uri in table.read().inputFiles()}) <= 6


def test_version_with_truncated_manifest_is_ignored(spark, output):
    table = VersionedTable(output, ("id",))
    for text in ("first", "second"):
        table.upsert(rows(spark, ("a", 1, text), ("b", 1, text)))
    output.write_note("_layers_1.json", "[2, [0")
    assert values(table.read(), "part", "text") == [("a", "first"), ("b", "first")]
    table.upsert(rows(spark, ("c", 1, "third")))
    assert values(table.read(), "part", "text") == [("c", "third")]
