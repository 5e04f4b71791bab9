"""Intermediate tables and binary files in the folder that all executors share."""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

import chamberflow
from chamberflow.session import shared_dir
from chamberflow.sources import tables

_SENT: set[str] = set()
_WRITTEN: ContextVar[list[str] | None] = ContextVar("written", default=None)


def send_code(spark: SparkSession) -> None:
    """Send this package to the Python workers, once for each application, so that executors need no copy."""
    context, package = spark.sparkContext, Path(chamberflow.__file__).parent
    if context.applicationId in _SENT or not package.is_dir():
        return
    archive = os.path.join(tempfile.mkdtemp(prefix="chamberflow-code-"), "chamberflow.zip")
    with zipfile.ZipFile(archive, "w") as file:
        for source in sorted(package.rglob("*.py")):
            file.write(source, source.relative_to(package.parent))
    context.addPyFile(archive)
    _SENT.add(context.applicationId)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A landed table, for jobs that run this package's code on the workers."""
    send_code(spark)
    return tables.read_table(spark, data_dir, name)


def new_folder(spark: SparkSession, label: str) -> str:
    """The path of a folder of its own under the shared folder. Nothing is created yet."""
    return f"{shared_dir(spark).rstrip('/')}/{label}-{uuid.uuid4().hex}"


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to the shared folder once and return the written table.

    Later steps then start from files, so a lost executor costs no more than its own tasks.
    """
    path = new_folder(df.sparkSession, label)
    df.write.option("compression", "zstd").parquet(path)
    if (written := _WRITTEN.get()) is not None:
        written.append(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def tables_written() -> Iterator[list[str]]:
    """The paths of the tables that ``stored`` writes inside the block, in order."""
    token = _WRITTEN.set([])
    try:
        yield _WRITTEN.get()
    finally:
        _WRITTEN.reset(token)


def remove_all_but_last(written: list[str]) -> None:
    """Remove tables listed by ``tables_written``, except the last one, which needs none of them any more."""
    while len(written) > 1:
        filesystem, path = _filesystem(written[0])
        filesystem.delete_dir(path)
        del written[0]


def _filesystem(uri: str):
    from pyarrow import fs

    return fs.FileSystem.from_uri(uri) if "://" in uri or uri.startswith("file:/") else (fs.LocalFileSystem(), uri)


class FileWriter:
    """Writes one binary file under a temporary name and gives it its own name when complete.

    A task that is run again writes the same content, so the last complete copy stands.
    """

    def __init__(self, uri: str):
        self.uri = uri
        self._fs, self._path = _filesystem(uri)
        self._fs.create_dir(self._path.rpartition("/")[0], recursive=True)
        self._part = f"{self._path}.{uuid.uuid4().hex}.part"
        self._out = self._fs.open_output_stream(self._part, compression=None)
        self.position = 0

    def write(self, data: bytes) -> None:
        self._out.write(data)
        self.position += len(data)

    def close(self) -> None:
        self._out.close()
        self._fs.move(self._part, self._path)


def read_chunks(uri: str, size: int = 1 << 20) -> Iterator[bytes]:
    filesystem, path = _filesystem(uri)
    with filesystem.open_input_stream(path, compression=None) as stream:
        while chunk := stream.read(size):
            yield chunk


def read_ranges(uri: str, ranges: Iterable[tuple[int, int]]) -> Iterator[bytes]:
    """The bytes of each (offset, size) of one file, in the order given."""
    filesystem, path = _filesystem(uri)
    with filesystem.open_input_file(path) as file:
        for offset, size in ranges:
            file.seek(offset)
            yield file.read(size)
