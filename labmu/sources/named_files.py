"""A Spark data source that writes rows of ``name`` and ``content`` as files.

Every task writes to a folder of its own attempt.  When all tasks have ended, the files
of those that Spark accepted move to their names, so each exists once however often
tasks failed or were repeated.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow.fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Row
from pyspark.sql.datasource import DataSource, DataSourceWriter, WriterCommitMessage
from pyspark.sql.types import StructType

from labmu.session import ship_package


@dataclass
class Written(WriterCommitMessage):
    folder: str
    names: list[str]


class NamedFilesWriter(DataSourceWriter):
    def __init__(self, uri: str):
        self.uri = uri
        self.draft = f"_draft-{uuid.uuid4().hex}"

    def _open(self) -> tuple[pyarrow.fs.FileSystem, str]:
        # A local path needs no scheme; others name the store.
        store, path = pyarrow.fs.FileSystem.from_uri(self.uri)
        return store, path.rstrip("/")

    def write(self, iterator: Iterator[Row]) -> Written:
        store, root = self._open()
        folder, names = f"{self.draft}/{TaskContext.get().taskAttemptId()}", []
        for row in iterator:
            path = f"{root}/{folder}/{row['name']}"
            store.create_dir(path.rpartition("/")[0])
            with store.open_output_stream(path) as out:
                out.write(bytes(row["content"]))
            names.append(row["name"])
        return Written(folder, names)

    def commit(self, messages: list[Written | None]) -> None:
        store, root = self._open()
        store.create_dir(root)
        for message in filter(None, messages):
            for name in message.names:
                store.create_dir(f"{root}/{name}".rpartition("/")[0])
                store.move(f"{root}/{message.folder}/{name}", f"{root}/{name}")
        self.abort(messages)

    def abort(self, messages: list[Written | None]) -> None:
        store, root = self._open()
        if store.get_file_info(f"{root}/{self.draft}").type != pyarrow.fs.FileType.NotFound:
            store.delete_dir(f"{root}/{self.draft}")


class NamedFiles(DataSource):
    @classmethod
    def name(cls) -> str:
        return "labmu_named_files"

    def writer(self, schema: StructType, overwrite: bool) -> DataSourceWriter:
        return NamedFilesWriter(self.options["path"])


def write_files(files: DataFrame, folder: str) -> None:
    """Write each row's ``content`` to the file ``name`` (which may have folders) in a folder."""
    spark = files.sparkSession
    ship_package(spark)
    spark.dataSource.register(NamedFiles)
    files.select("name", "content").write.format(NamedFiles.name()).mode("append").save(folder)
