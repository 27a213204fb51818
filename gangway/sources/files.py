"""Small-file I/O and folder listings for any Hadoop-compatible file system. These helpers never delete files."""

import json
from collections.abc import Sequence
from typing import Any

from pyspark.sql import SparkSession

OWNERSHIP_MARKER = "_GANGWAY"
COMPLETE_MARKER = "_COMPLETE"
_METADATA_FILE_PATTERNS = (COMPLETE_MARKER, "_SUCCESS", "_temporary", ".*.crc")


def locate(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, hadoop_path = locate(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a file."""
    fs, hadoop_path = locate(spark, path)
    return fs.isFile(hadoop_path)


def find_first_data_file(spark: SparkSession, path: str) -> str | None:
    """Return the name of the first data file at or below ``path``, if any, without listing every file."""
    fs, hadoop_path = locate(spark, path)
    listing = fs.listFiles(hadoop_path, True) if fs.exists(hadoop_path) else None
    while listing is not None and listing.hasNext():
        name = listing.next().getPath().getName()
        if not name.startswith(("_", ".")):
            return name
    return None


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match ``pattern``."""
    fs, hadoop_path = locate(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(hadoop_path) or []]


def claim_output_folder(spark: SparkSession, folder: str) -> str:
    """Add an ownership marker and return ``folder``. Raise ``FileExistsError`` if it contains data but no marker.

    Without the marker, an unrelated table looks like previous output, so a job could even overwrite its own input.
    """
    fs, marker_path = locate(spark, f"{folder}/{OWNERSHIP_MARKER}")
    if not fs.exists(marker_path):
        if find_first_data_file(spark, folder) is not None:
            raise FileExistsError(
                f"{folder} holds something other than earlier output and is left alone"
            )
        fs.create(marker_path, True).close()
    return folder


def require_safe_to_overwrite(
    spark: SparkSession, path: str, patterns: Sequence[str] = ("part-*",)
) -> None:
    """Raise ``FileExistsError`` unless ``path`` is absent or contains only metadata and output matching ``patterns``.

    Spark's overwrite mode clears the target folder, so a mistyped path could delete unrelated files.
    """
    fs, hadoop_path = locate(spark, path)
    if not fs.exists(hadoop_path):
        return
    output_filter = spark._jvm.org.apache.hadoop.fs.GlobFilter(
        "{" + ",".join([*patterns, *_METADATA_FILE_PATTERNS]) + "}"
    )
    if fs.isFile(hadoop_path) or len(fs.listStatus(hadoop_path, output_filter)) < len(
        fs.listStatus(hadoop_path)
    ):
        raise FileExistsError(
            f"{path} holds something other than earlier output and is left alone"
        )


def write_json(spark: SparkSession, path: str, document: Any) -> None:
    """Write a small JSON document, overwriting any existing file."""
    fs, hadoop_path = locate(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(json.dumps(document, indent=2, ensure_ascii=False).encode())
    finally:
        stream.close()


def read_json(spark: SparkSession, path: str) -> Any:
    """Read a small JSON document. Return ``None`` if it is missing or malformed, such as after a partial write."""
    fs, hadoop_path = locate(spark, path)
    if not fs.exists(hadoop_path):
        return None
    stream = fs.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    except ValueError:
        return None
    finally:
        stream.close()


def mark_complete(spark: SparkSession, folder: str) -> None:
    """Write a completion marker to ``folder``, since Spark's own ``_SUCCESS`` marker can be disabled."""
    fs, marker_path = locate(spark, f"{folder}/{COMPLETE_MARKER}")
    fs.create(marker_path, True).close()


def is_complete(spark: SparkSession, folder: str) -> bool:
    """Return whether ``folder`` contains the marker written by ``mark_complete``."""
    return exists(spark, f"{folder}/{COMPLETE_MARKER}")
