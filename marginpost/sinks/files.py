"""Write one workbook file per recipient directly from the executors."""

from __future__ import annotations

import posixpath
import re
from collections.abc import Iterator, Sequence
from contextlib import suppress
from uuid import uuid4

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marginpost.folders import Folder
from marginpost.functions.text import folder_name, concat_text
from marginpost.scale.parallel import register_module_by_value
from marginpost.scale.staging import stage
from marginpost.scale.tuning import small_batches
from marginpost.sources.listing import list_input_files

register_module_by_value(__name__)

# The recipient-facing name is set in the message, so changing it leaves no duplicate file.
_FILE_NAME = "report.xlsx"


def write_workbooks(
    df: DataFrame, folder: Folder, extra_cols: Sequence[str] = ()
) -> DataFrame:
    """Write each ``workbook`` under its ``recipient_email``; return ``file_path`` and ``error``.

    A failed write is reported in ``error`` and does not stop the others. Null workbooks are
    skipped. Each file is written to a temporary path and then renamed, so task retries are
    idempotent. Columns in ``extra_cols`` are passed through to the result.
    """
    root_uri = folder.uri()

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, base = resolve_file_system(root_uri)
        for batch in batches:
            errors = [
                _write_file(fs, f"{base}/{path}", data.as_buffer()) if path else None
                for path, data in zip(batch["path"].to_pylist(), batch["workbook"])
            ]
            results = batch.select(["recipient_email", *extra_cols, "path"])
            yield results.append_column("error", pa.array(errors, batch["path"].type))

    path = F.when(F.isnotnull("workbook"), _recipient_file_path())
    files_df = df.select("recipient_email", *extra_cols, path.alias("path"), "workbook")
    # Without a shuffle, a task that also builds the workbooks would use two Python workers,
    # each holding its own copy of the data.
    files_df = files_df.hint("rebalance", "recipient_email")
    status_df = files_df.mapInArrow(
        write_partition, files_df.drop("workbook").schema.add("error", "string")
    )
    full_path = F.when(
        F.isnull("error"), concat_text(f"{folder.full_path()}/", F.col("path"))
    )
    result_df = status_df.select(
        "recipient_email", full_path.alias("file_path"), "error", *extra_cols
    )
    with small_batches(df.sparkSession):
        return stage(result_df)


def retire_workbooks(folder: Folder, written_df: DataFrame) -> None:
    """Move stale workbooks that ``write_workbooks`` did not overwrite to a ``retired`` folder.

    Nothing is deleted, and only files matching this module's workbook file name are moved.
    """
    if not folder.exists():
        return
    root_uri = folder.parent.uri()
    retired_dir = f"retired/{uuid4().hex}"
    current_dir = folder.name

    def move_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, base = resolve_file_system(root_uri)
        for batch in batches:
            for path in batch["path"].to_pylist():
                fs.create_dir(posixpath.dirname(f"{base}/{retired_dir}/{path}"))
                # On a task retry, some files may already have been moved.
                with suppress(FileNotFoundError):
                    fs.move(
                        f"{base}/{current_dir}/{path}", f"{base}/{retired_dir}/{path}"
                    )
            yield batch

    options = {"pathGlobFilter": _FILE_NAME, "recursiveFileLookup": True}
    files_df = list_input_files(
        folder.spark.read.load(folder.path, "binaryFile", **options)
    )
    existing_paths_df = files_df.select(
        F.substring_index("file_path", "/", -2).alias("path")
    )
    written_paths_df = written_df.filter(F.isnotnull("file_path")).select(
        _recipient_file_path()
    )
    existing_paths_df.subtract(written_paths_df).mapInArrow(
        move_files, "path string"
    ).count()


def resolve_file_system(uri: str) -> tuple[FileSystem, str]:
    """Resolve a URI to an Arrow file system and a path within it."""
    # Arrow expects s3 in place of Hadoop's s3a and s3n schemes.
    return FileSystem.from_uri(re.sub(r"\As3[an]:", "s3:", uri))


def _recipient_file_path() -> Column:
    return concat_text(folder_name("recipient_email"), f"/{_FILE_NAME}")


def _write_file(fs: FileSystem, path: str, content: pa.Buffer) -> str | None:
    parent = posixpath.dirname(path)
    temp_path = f"{parent}/.{uuid4().hex}.tmp"
    try:
        fs.create_dir(parent)
        with fs.open_output_stream(temp_path) as stream:
            stream.write(content)
        fs.move(temp_path, path)
    except OSError as error:
        return str(error)
    return None
