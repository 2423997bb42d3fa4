"""Raw payloads kept as files named after their url, and folders of such files listed back.

Writing one file per payload is per-row work on the executors; each file is written
under a temporary name and renamed into place, so a retried task never leaves a
half-written file, and a name already present is not written again. Folders may lie in
any file system that every executor and pyarrow can reach: a shared mount, HDFS or an object store.
"""

from __future__ import annotations

import hashlib
import posixpath
import uuid
from collections.abc import Iterator

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

RESULT_SCHEMA = "file_name string, url string, written boolean"
LISTED_SCHEMA = "file_name string, bytes bigint, md5 string"
# Bytes of a file held at a time, and names of a folder per task.
CHUNK_BYTES = 1 << 20
FILES_PER_TASK = 2_000


def _open_folder(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system of a folder, and the folder's path in it."""
    if folder.startswith("file:"):
        return fs.LocalFileSystem(), "/" + folder[len("file:") :].lstrip("/")
    return fs.FileSystem.from_uri(folder)


def store_payloads(payloads: DataFrame, folder: str) -> DataFrame:
    """Write ``content`` of every row to ``folder/file_name``; returns one row per payload.

    Only rows with a non-null ``content`` are written (a failed download keeps no
    file). ``written`` is false when the name was already stored.
    """

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        files, target = _open_folder(folder)
        files.create_dir(target, recursive=True)
        for pdf in batches:
            written = []
            for name, content in zip(pdf["file_name"], pdf["content"]):
                dest = posixpath.join(target, name)
                new = files.get_file_info(dest).type == fs.FileType.NotFound
                if new:
                    part = posixpath.join(target, f".{uuid.uuid4().hex}.part")
                    with files.open_output_stream(part, compression=None) as out:
                        out.write(bytes(content))
                    files.move(part, dest)
                written.append(new)
            yield pd.DataFrame({"file_name": pdf["file_name"], "url": pdf["url"], "written": written})

    rows = payloads.where(F.col("content").isNotNull()).select("file_name", "url", "content")
    return rows.mapInPandas(write, RESULT_SCHEMA)


def scan_files(spark: SparkSession, folder: str) -> DataFrame:
    """One row per regular file directly in ``folder`` (subfolders not listed), empty and hidden ones
    included: ``file_name``, ``bytes`` and the lower-case hex ``md5`` of the content.

    Only names are listed up front; the executors read the files.
    """
    files, target = _open_folder(folder)
    names = [(info.base_name,) for info in files.get_file_info(fs.FileSelector(target)) if info.type == fs.FileType.File]

    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        files, target = _open_folder(folder)
        for pdf in batches:
            rows = []
            for name in pdf["file_name"]:
                size, md5 = 0, hashlib.md5(usedforsecurity=False)
                with files.open_input_stream(posixpath.join(target, name), compression=None) as content:
                    while chunk := content.read(CHUNK_BYTES):
                        size += len(chunk)
                        md5.update(chunk)
                rows.append((name, size, md5.hexdigest()))
            yield pd.DataFrame(rows, columns=["file_name", "bytes", "md5"])

    tasks = max(1, -(-len(names) // FILES_PER_TASK), min(len(names), spark.sparkContext.defaultParallelism))
    return spark.createDataFrame(names, "file_name string").repartition(tasks).mapInPandas(digest, LISTED_SCHEMA)
