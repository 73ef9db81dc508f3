"""Listing folders and copying whole files, inside Spark tasks.

Spark's own readers hide names that start with '_' or '.', and split files into rows. Here every name
counts, and a file arrives byte for byte or not at all. Paths may be local ones or URIs of any file
system that Arrow knows (HDFS, S3 and others).
"""

import posixpath
import uuid

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame

_CHUNK = 8 << 20


def _listed(create: bool):
    def listed(batches):
        for batch in batches:
            rows = []
            for folder in batch.column("folder").to_pylist():
                system, path = fs.FileSystem.from_uri(folder)
                if create:
                    system.create_dir(path, recursive=True)
                for entry in system.get_file_info(fs.FileSelector(path, allow_not_found=True)):
                    rows.append({"folder": folder, "file_name": entry.base_name, "is_file": entry.is_file, "length": entry.size})
            yield pa.RecordBatch.from_pylist(rows, pa.schema(
                {"folder": pa.string(), "file_name": pa.string(), "is_file": pa.bool_(), "length": pa.int64()}))
    return listed


def list_folders(folders: DataFrame, create: bool = False) -> DataFrame:
    """What lies directly in each folder of the column ``folder``: folder, file_name, is_file and length.

    A missing folder has no rows; with ``create`` it is made.
    """
    return folders.select("folder").distinct().mapInArrow(
        _listed(create), "folder string, file_name string, is_file boolean, length long")


def _copy(source: str, target: str) -> int:
    """Copies a file and returns its number of lines. It appears under its name only when it is whole."""
    (here, path), (there, end) = fs.FileSystem.from_uri(source), fs.FileSystem.from_uri(target)
    unfinished = posixpath.join(posixpath.dirname(posixpath.dirname(end)), ".unfinished")
    part = posixpath.join(unfinished, uuid.uuid4().hex)
    lines, last = 0, b"\n"
    with here.open_input_stream(path, compression=None) as content:
        for folder in (unfinished, posixpath.dirname(end)):
            there.create_dir(folder, recursive=True)
        with there.open_output_stream(part, compression=None) as out:
            while chunk := content.read(_CHUNK):
                out.write(chunk)
                lines, last = lines + chunk.count(b"\n"), chunk[-1:]
    there.move(part, end)
    return lines + (last != b"\n")


def _copied(batches):
    for batch in batches:
        lines, errors = [], []
        for source, target in zip(batch.column("source").to_pylist(), batch.column("target").to_pylist()):
            try:
                lines.append(_copy(source, target))
                errors.append(None)
            except OSError as error:
                lines.append(None)
                errors.append(str(error))
        yield pa.RecordBatch.from_pydict({"source": batch.column("source"), "target": batch.column("target"),
                                          "n_lines": pa.array(lines, pa.int64()), "error": pa.array(errors, pa.string())})


def copy_files(pairs: DataFrame) -> DataFrame:
    """Copies each file ``source`` to ``target``: adds n_lines, or the error that kept a file from being copied.

    The copies are made whenever the result is computed, so write it before using it twice. Files are
    spread over tasks; each is streamed, so its size doesn't matter. A repeated task copies a file again
    and puts it in place of the first copy.
    """
    return pairs.select("source", "target").repartition("source").mapInArrow(
        _copied, "source string, target string, n_lines long, error string")
