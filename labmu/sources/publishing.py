"""Report files under their own names, published together as one version.

A version is a folder whose name follows from its inputs.  Each step writes one table
or set of files there and is marked when finished, so that a run started again
after a stop goes on with the first step that isn't.  Only when all are finished does
the file ``current`` name the version; it is replaced in one move, and readers who
start from it find one complete set of reports at any time.  Older versions stay.

Spark writes each report file as the only part of a folder, and commits it once
however often its task was repeated; the part then gets its name.  Files are moved
through Hadoop's interface, so any store that Spark writes to will do.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

CURRENT = "current"
DONE = "_SUCCESS"
# Characters that file names can't hold everywhere, and the sign that stands for them.
UNSAFE = '%/\\:*?"<>|'


def safe_name(name: Column) -> Column:
    """The name with unsafe characters as percent codes, so that different names stay different."""
    for character in UNSAFE:
        name = F.replace(name, F.lit(character), F.lit(f"%{ord(character):02X}"))
    return name


class Store:
    """Moves and marks of files through Hadoop's interface."""

    def __init__(self, spark: SparkSession):
        self._gateway, self._hadoop = spark.sparkContext._gateway, spark._jvm.org.apache.hadoop.fs
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()

    def _at(self, path: str):
        """The store that holds a path, and the path in its terms."""
        place = self._hadoop.Path(path)
        files = place.getFileSystem(self._conf)
        return files, files.makeQualified(place)

    def exists(self, path: str) -> bool:
        files, place = self._at(path)
        return files.exists(place)

    def children(self, path: str) -> list[str]:
        files, place = self._at(path)
        return [status.getPath().toString() for status in files.listStatus(place)]

    def state(self, path: str) -> list[str]:
        """Name, size and time of each file below a path."""
        files, place = self._at(path)
        found, below = [], files.listFiles(place, True)
        while below.hasNext():
            status = below.next()
            found.append(f"{status.getPath()} {status.getLen()} {status.getModificationTime()}")
        return sorted(found)

    def write(self, path: str, text: str) -> None:
        files, place = self._at(path)
        stream = files.create(place, True)
        stream.write(bytearray(text.encode()))
        stream.close()

    def move(self, source: str, target: str) -> None:
        """Rename a file, replacing the target in the same step."""
        rename = getattr(self._hadoop, "Options$Rename")
        options = self._gateway.new_array(rename, 1)
        options[0] = rename.OVERWRITE
        files, place = self._at(source)
        self._hadoop.FileContext.getFileContext(files.getUri(), self._conf).rename(place, self._at(target)[1], options)

    def remove(self, path: str) -> None:
        files, place = self._at(path)
        files.delete(place, True)


def write_named_files(rows: DataFrame, folder: str, name: str, order_by: list[str], kind: str = "csv",
                      names: DataFrame | None = None) -> None:
    """One file for each value of the column ``name``, called so, with its rows in order.

    ``kind`` is 'csv', with headings and blanks for missing values, or 'text' for
    rows with one text column besides.  ``order_by`` is not written in text files.
    ``names`` has the names of all files, where finding them in ``rows`` takes long.
    """
    store, parts = Store(rows.sparkSession), f"{folder}/_parts-{uuid.uuid4().hex}"
    key = F.sha2(F.col(name), 256)
    found = {row.key: row.name for row in (rows if names is None else names).select(key.alias("key"), F.col(name).alias("name")).distinct().toLocalIterator()}
    ordered = (rows.withColumn("_file", key).repartition("_file")
               .sortWithinPartitions("_file", *(F.asc_nulls_last(c) for c in order_by)).drop(name))
    if kind == "text":
        ordered = ordered.drop(*order_by)
    ordered.write.partitionBy("_file").format(kind).options(**({"header": True, "nullValue": ""} if kind == "csv" else {})).save(parts)
    for key, file_name in found.items():
        part, = (p for p in store.children(f"{parts}/_file={key}") if "/part-" in p)
        store.move(part, f"{folder}/{file_name}")
    store.remove(parts)


class Version:
    """One version of a set of reports, written step by step and then published."""

    def __init__(self, spark: SparkSession, root: str, sources: Iterable[str], *settings: object):
        self.spark, self.root, self._store = spark, root, Store(spark)
        seen = [line for source in sources if self._store.exists(source) for line in self._store.state(source)]
        self.name = hashlib.sha256("\n".join([*map(str, settings), *seen]).encode()).hexdigest()[:16]
        self.folder = f"{root}/versions/{self.name}"

    def table(self, name: str, build: Callable[[], DataFrame]) -> DataFrame:
        """The finished table of this name, built first if need be."""
        path = f"{self.folder}/{name}"
        if not self._store.exists(f"{path}/{DONE}"):
            build().write.mode("overwrite").parquet(path)
        return self.spark.read.parquet(path)

    def files(self, name: str, rows: DataFrame, file_name: str, order_by: list[str]) -> None:
        """A folder of CSV files, unless it is finished."""
        path = f"{self.folder}/{name}"
        if not self._store.exists(f"{path}/{DONE}"):
            write_named_files(rows, path, file_name, order_by)
            self._store.write(f"{path}/{DONE}", "")

    def publish(self) -> None:
        """Let readers see this version from now on."""
        replace_current(self.spark, self.root, self.name)


def replace_current(spark: SparkSession, root: str, name: str) -> None:
    """Name the version that readers should use, in one step."""
    store, draft = Store(spark), f"{root}/_{CURRENT}-{uuid.uuid4().hex}"
    store.write(draft, name)
    store.move(draft, f"{root}/{CURRENT}")


def published(spark: SparkSession, root: str) -> str | None:
    """Folder of the version that readers should use, if there is one."""
    if not Store(spark).exists(f"{root}/{CURRENT}"):
        return None
    return f"{root}/versions/{spark.read.text(f'{root}/{CURRENT}').first()[0]}"
