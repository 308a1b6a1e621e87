"""Record files of any size as a Spark data source, for reading and writing.

Reading takes one frame at a time from each file, so neither a file nor a row
has to hold it whole.  A file is read by one task, because only its frames tell
where the next one starts; many files are read by many tasks.

Writing gives each task a file of its own under a name that nobody reads yet.
When all tasks have ended, the files that belong to successful attempts are given
their final names.  A task that is repeated leaves nothing behind.

Files are opened through pyarrow's file systems, so paths may be local, in HDFS or
in an object store.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyarrow.fs import FileInfo, FileSelector, FileSystem, FileType
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.datasource import DataSource, DataSourceArrowWriter, DataSourceReader, InputPartition, WriterCommitMessage

from quarry.sources import tfrecord as tfr

#: Bytes that are fetched from a file at a time.
BUFFER = 1 << 20


def _open(path: str) -> tuple[FileSystem, str]:
    """The file system of a path and the path there."""
    return FileSystem.from_uri(re.sub(r"^(\w+):/(?!/)", r"\1:///", path))


def _record_files(path: str) -> list[FileInfo]:
    """The file at ``path``, or all files in and below the folder, hidden ones left out."""
    system, place = _open(path)
    found = system.get_file_info(place)
    if found.type == FileType.File:
        return [found]
    inside = system.get_file_info(FileSelector(place, recursive=True))
    hidden = ("_", ".")
    return sorted(
        (f for f in inside if f.type == FileType.File and not any(part.startswith(hidden) for part in f.path[len(place) :].split("/") if part)),
        key=lambda f: f.path,
    )


@dataclass
class RecordFile(InputPartition):
    path: str
    size: int


class RecordReader(DataSourceReader):
    def __init__(self, path: str, typed: T.StructType | None):
        self.path, self.typed = path, typed

    def partitions(self) -> list[RecordFile]:
        return [RecordFile(file.path, file.size) for file in _record_files(self.path)] or [RecordFile("", 0)]

    def read(self, partition: RecordFile) -> Iterator[pa.RecordBatch]:
        frames = self.frames(partition) if partition.path else iter(())
        return tfr.typed(frames, self.typed) if self.typed else frames

    def frames(self, partition: RecordFile) -> Iterator[pa.RecordBatch]:
        system, _ = _open(self.path)
        out = tfr._FrameBuffer()
        with system.open_input_stream(partition.path, buffer_size=BUFFER) as file:
            yield from tfr.walk(out, partition.path, file, partition.size)
        yield out.flush()


@dataclass
class Written(WriterCommitMessage):
    name: str | None


class RecordWriter(DataSourceArrowWriter):
    def __init__(self, folder: str):
        self.folder, self.run = folder, f"_writing-{uuid.uuid4().hex}"

    def write(self, iterator: Iterator[pa.RecordBatch]) -> Written:
        """Write one task's payloads to a new file; no file if there are none."""
        system, place = _open(self.folder)
        name, file = f"part-{uuid.uuid4().hex}.tfrecord", None
        try:
            for batch in iterator:
                if batch.num_rows and file is None:
                    system.create_dir(f"{place}/{self.run}")
                    file = system.open_output_stream(f"{place}/{self.run}/{name}", buffer_size=BUFFER)
                if batch.num_rows:
                    file.write(tfr.encode_file(batch.column("payload").to_pylist()))
        finally:
            if file is not None:
                file.close()
        return Written(name if file is not None else None)

    def commit(self, messages: list[Written | None]) -> None:
        system, place = _open(self.folder)
        system.create_dir(place)
        for message in messages:
            if message and message.name:
                system.move(f"{place}/{self.run}/{message.name}", f"{place}/{message.name}")
        self.abort(messages)

    def abort(self, messages: list[Written | None]) -> None:
        """Delete what this run has written and not given its final name."""
        system, place = _open(self.folder)
        if system.get_file_info(f"{place}/{self.run}").type == FileType.Directory:
            system.delete_dir(f"{place}/{self.run}")


class RecordFiles(DataSource):
    """``spark.read.format("record_files")`` and ``df.write.format("record_files")``."""

    @classmethod
    def name(cls) -> str:
        return "record_files"

    def schema(self) -> str:
        columns = self.options.get("columns")
        return tfr.typed_schema(columns) if columns else tfr.FRAME_SCHEMA

    def reader(self, schema: T.StructType) -> RecordReader:
        return RecordReader(self.options["path"], schema if self.options.get("columns") else None)

    def writer(self, schema: T.StructType, overwrite: bool) -> RecordWriter:
        if overwrite:
            raise ValueError("record files are only added to a folder; write to a new one")
        return RecordWriter(self.options["path"])


def scan_records(spark: SparkSession, path: str, columns: str | None = None) -> DataFrame:
    """The records of a file or of all files in a folder, each file of any size.

    Without ``columns``, frames as from ``tfrecord.split_frames``.  With ``columns``, such
    as ``label bigint, tags array<string>``, typed rows as from ``tfrecord.typed_records``.
    """
    spark.dataSource.register(RecordFiles)
    reader = spark.read.format("record_files")
    return (reader.option("columns", columns) if columns else reader).load(path)


def write_records(payloads: DataFrame, folder: str) -> None:
    """Add the column ``payload`` to ``folder`` as record files, one for each task that has rows."""
    payloads.sparkSession.dataSource.register(RecordFiles)
    payloads.select("payload").write.format("record_files").mode("append").save(folder)
