"""Write requests as corpus files under their own names, and read zipped corpora member by member.

Tasks open files through ``pyarrow.fs``, which reaches local and mounted folders,
HDFS, S3 and GCS by their URIs.
"""

from __future__ import annotations

import zipfile
from collections.abc import Iterator
from posixpath import dirname, normpath
from uuid import uuid4

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.datasource import DataSource, DataSourceArrowWriter, WriterCommitMessage

from wafscope.operators.common import materialize
from wafscope.session import ship_with_tasks

ship_with_tasks(__name__)

#: Unpacked bytes of an archive's members that are read in one go, and tasks that share the reading.
MEMBER_BYTES = 64 << 20
MOST_TASKS = 20_000
#: An archive with a member is larger; ``zipfile`` would look for more in an empty one than Arrow's files allow.
EMPTY_BYTES = 64


class Written(WriterCommitMessage):
    """Names of the files that a task finished, and the folder they wait in."""

    def __init__(self, folder: str, names: list[str]):
        self.folder, self.names = folder, names


class RequestFileWriter(DataSourceArrowWriter):
    """Writes sorted (source_file, request) rows, one JSON array per source file.

    A task streams its files to a folder of its own, so memory does not grow with
    a file and a repeated task disturbs no other.  When all tasks have ended, each
    file moves to its place in one step.  If the job fails, nothing appears.
    """

    def __init__(self, out: str):
        self.out, self.waiting = out.rstrip("/"), f"{out.rstrip('/')}/.writing-{uuid4().hex}"

    def write(self, iterator: Iterator[pa.RecordBatch]) -> Written:
        from pyspark import TaskContext

        files, folder = fs.FileSystem.from_uri(f"{self.waiting}/{TaskContext.get().taskAttemptId()}")
        names, stream = [], None
        for batch in iterator:
            for name, request in zip(batch["source_file"].to_pylist(), batch["request"].to_pylist()):
                if not names or name != names[-1]:
                    if normpath(name) != name or name.startswith(("/", "../")):
                        raise ValueError(f"not a path below the corpus folder: {name}")
                    if stream:
                        stream.write(b"\n]\n")
                        stream.close()
                    files.create_dir(dirname(f"{folder}/{name}"))
                    stream = files.open_output_stream(f"{folder}/{name}")
                    names.append(name)
                    stream.write(b"[\n")
                else:
                    stream.write(b",\n")
                stream.write(request.encode())
        if stream:
            stream.write(b"\n]\n")
            stream.close()
        return Written(folder, names)

    def commit(self, messages: list[Written | None]) -> None:
        files, out = fs.FileSystem.from_uri(self.out)
        made = set()
        for message in filter(None, messages):
            for name in message.names:
                parent = dirname(f"{out}/{name}")
                if parent not in made:
                    files.create_dir(parent)
                    made.add(parent)
                files.move(f"{message.folder}/{name}", f"{out}/{name}")
        self.abort(messages)

    def abort(self, messages: list[Written | None]) -> None:
        files, folder = fs.FileSystem.from_uri(self.waiting)
        if files.get_file_info(folder).type == fs.FileType.Directory:
            files.delete_dir(folder)


class RequestFiles(DataSource):
    @classmethod
    def name(cls) -> str:
        return "request_files"

    def schema(self) -> str:
        return "source_file string, request string"

    def writer(self, schema, overwrite: bool) -> RequestFileWriter:
        return RequestFileWriter(self.options["path"])


def write_corpus(requests: DataFrame, out: str) -> None:
    """Write every request to the file that its ``source_file`` names below ``out``, in source_pos order.

    NULL headers and data become JSON null.  Repeated request keys are written
    once.  A file of the same name is replaced; others in ``out`` stay.
    """
    requests.sparkSession.dataSource.register(RequestFiles)
    element = F.to_json(F.struct("method", "url", "headers", "data"), {"ignoreNullFields": "false"})
    (requests.dropDuplicates(["source_file", "source_pos"]).select("source_file", "source_pos", element.alias("request"))
     .repartition("source_file").sortWithinPartitions("source_file", "source_pos").select("source_file", "request")
     .write.format(RequestFiles.name()).mode("append").save(out))


def _text(raw: bytes) -> str | None:
    """The text of a member, or None (no valid JSON) when it is not UTF-8."""
    try:
        return raw.decode("utf-8")
    except UnicodeDecodeError:
        return None


def _list_members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Ranges of each archive's members that unpack to about MEMBER_BYTES, from its directory alone."""
    for archive in (path for batch in batches for path in batch["path"].to_pylist()):
        files, path = fs.FileSystem.from_uri(archive)
        if files.get_file_info(path).size < EMPTY_BYTES:
            continue
        with files.open_input_file(path) as stream, zipfile.ZipFile(stream) as packed:
            sizes = [info.file_size for info in packed.infolist()]
        starts, held = [0] if sizes else [], 0
        for at, size in enumerate(sizes):
            if held and held + size > MEMBER_BYTES:
                starts.append(at)
                held = 0
            held += size
        yield pa.RecordBatch.from_pydict({"archive": pa.array([archive] * len(starts), pa.string()),
                                          "first": pa.array(starts, pa.int64()),
                                          "end": pa.array([*starts[1:], len(sizes)][:len(starts)], pa.int64())})


def _read_members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in (row for batch in batches for row in batch.to_pylist()):
        files, path = fs.FileSystem.from_uri(part["archive"])
        with files.open_input_file(path) as stream, zipfile.ZipFile(stream) as packed:
            for info in packed.infolist()[part["first"]:part["end"]]:
                if not info.is_dir():
                    yield pa.RecordBatch.from_pydict({"archive": [part["archive"]], "path": [info.filename],
                                                      "content": pa.array([_text(packed.read(info))], pa.string())})


def read_archives(spark: SparkSession, pattern: str) -> DataFrame:
    """``(archive, path, content)`` of every member of the zip files matching ``pattern``.

    ``content`` is NULL for a member that is not UTF-8 text.  An archive's
    directory says where its members lie, so several tasks read one archive, each
    only its own members and one at a time.
    """
    archives = spark.read.format("binaryFile").load(pattern).select("path")
    parts = materialize(archives.mapInArrow(_list_members, "archive string, first long, end long"))
    # These rows are tiny: without a number, adaptive execution would give them all to one task.
    return (parts.repartition(min(max(parts.count(), 1), MOST_TASKS), "archive", "first")
            .mapInArrow(_read_members, "archive string, path string, content string"))
