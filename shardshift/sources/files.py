"""Read and write individually named files, such as scripts and manifests, on any shared file system."""

from __future__ import annotations

import posixpath
import re
import sys
import uuid
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col

from shardshift.workspace import qualify_path

# Pickle this module by value so the package does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Hadoop URI schemes mapped to their Arrow equivalents.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


def write_files(files_df: DataFrame, directory: str) -> int:
    """Write each row's ``content`` as a UTF-8 file at ``path`` under ``directory``; return the file count.

    Writes run on the executors. Each write is atomic and overwrites any existing file,
    so task retries are idempotent.
    """
    base_uri = qualify_path(files_df.sparkSession, directory)
    filesystem, root = resolve_arrow_path(base_uri)
    filesystem.create_dir(root)

    def write_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = resolve_arrow_path(base_uri)
        for batch in batches:
            for path, content in zip(
                batch["path"].to_pylist(), batch["content"].to_pylist()
            ):
                if {"", ".."} & set(path.split("/")):
                    raise ValueError(f"{path!r} is not a path below the folder")
                _write_file_atomically(filesystem, f"{root}/{path}", content)
            yield pa.record_batch({"files": [batch.num_rows]})

    file_counts_df = files_df.select("path", col("content").cast("binary")).mapInArrow(
        write_batches, "files long"
    )
    return file_counts_df.agg(F.sum("files")).first()[0] or 0


def read_files(spark: SparkSession, directory: str, pattern: str) -> DataFrame:
    """Return ``(path, length, content)`` for each non-empty file under ``directory`` whose name matches the glob."""
    reader = spark.read.format("binaryFile").options(
        recursiveFileLookup=True, pathGlobFilter=pattern
    )
    return (
        reader.load(directory).filter("length > 0").select("path", "length", "content")
    )


def with_file_contents(df: DataFrame, directory: str) -> DataFrame:
    """Add a ``content`` column with the text of the file at ``path`` under ``directory``, or null if missing.

    Executors open only the referenced files, which avoids listing a potentially large directory.
    """
    base_uri = qualify_path(df.sparkSession, directory)

    @arrow_udf("string")
    def read_contents(paths: pa.Array) -> pa.Array:
        filesystem, root = resolve_arrow_path(base_uri)
        return pa.array(
            (
                _read_text_file(filesystem, f"{root}/{path}")
                for path in paths.to_pylist()
            ),
            pa.string(),
        )

    return df.withColumn("content", read_contents.asNondeterministic()("path"))


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create or overwrite a small text file."""
    _write_file_atomically(
        *resolve_arrow_path(qualify_path(spark, path)), text.encode()
    )


def read_text(spark: SparkSession, path: str) -> str | None:
    """Read a small text file, or return None if it does not exist."""
    return _read_text_file(*resolve_arrow_path(qualify_path(spark, path)))


def copy_file(spark: SparkSession, source_path: str, target_path: str) -> None:
    """Copy a file within the same file system."""
    filesystem, resolved_path = resolve_arrow_path(qualify_path(spark, source_path))
    filesystem.copy_file(
        resolved_path, resolve_arrow_path(qualify_path(spark, target_path))[1]
    )


def file_names(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted file names in ``directory`` (non-recursive), or an empty list if it does not exist."""
    filesystem, resolved_path = resolve_arrow_path(qualify_path(spark, directory))
    entries = filesystem.get_file_info(
        fs.FileSelector(resolved_path, allow_not_found=True)
    )
    return sorted(entry.base_name for entry in entries if entry.is_file)


def remove_folder(spark: SparkSession, path: str) -> None:
    """Recursively delete a directory. Use only for directories created by the calling job."""
    filesystem, resolved_path = resolve_arrow_path(qualify_path(spark, path))
    filesystem.delete_dir(resolved_path)


def resolve_arrow_path(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a fully qualified Spark path to an Arrow file system and a path within it."""
    scheme, authority, path = re.fullmatch(r"(\w+):(?://([^/]*))?(.*)", uri).groups()
    if scheme == "file":
        return fs.LocalFileSystem(), path
    filesystem, root = fs.FileSystem.from_uri(
        f"{_ARROW_SCHEMES.get(scheme, scheme)}://{authority}/"
    )
    return filesystem, root.rstrip("/") + path


def _read_text_file(filesystem: fs.FileSystem, path: str) -> str | None:
    if not filesystem.get_file_info(path).is_file:
        return None
    with filesystem.open_input_stream(path, compression=None) as file:
        return file.read().decode(errors="replace")


def _write_file_atomically(
    filesystem: fs.FileSystem, path: str, content: bytes
) -> None:
    parent_dir = posixpath.dirname(path)
    filesystem.create_dir(parent_dir)
    # The leading dot hides the temporary file from Spark readers.
    temp_path = f"{parent_dir}/.{uuid.uuid4().hex}.draft"
    with filesystem.open_output_stream(temp_path, compression=None) as file:
        file.write(content)
    filesystem.move(temp_path, path)
