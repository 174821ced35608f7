"""File operations missing from the DataFrame API, for any Hadoop-compatible file system."""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import closing
from uuid import uuid4

from py4j.java_collections import JavaArray
from py4j.java_gateway import JavaClass
from pyspark.sql import DataFrame, SparkSession

_CONCAT = "fs.capability.paths.concat"


class FileSystem:
    """Wrapper around the Hadoop file system for ``location``."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._gateway = spark.sparkContext._gateway
        self._settings = spark._jsparkSession.sessionState().newHadoopConf()
        self._path = self._class("org.apache.hadoop.fs.Path")
        self._fs = self._path(location).getFileSystem(self._settings)
        if self._fs.getUri().getScheme() == "file":
            # Bypass the checksum layer to avoid writing hidden .crc files next to published files.
            self._fs = self._fs.getRawFileSystem()

    def absolute(self, path: str) -> str:
        return self._fs.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def is_folder(self, path: str) -> bool:
        return (
            self.exists(path) and self._fs.getFileStatus(self._path(path)).isDirectory()
        )

    def names(self, folder: str) -> list[str]:
        """Return the sorted entry names in a folder, or an empty list if it does not exist."""
        if not self.exists(folder):
            return []
        entries = self._fs.listStatus(self._path(folder))
        return sorted(entry.getPath().getName() for entry in entries)

    def size(self, path: str) -> int:
        """Return the size in bytes of a file, or of all files under a folder."""
        return self._fs.getContentSummary(self._path(path)).getLength()

    def make_folder(self, folder: str) -> None:
        if not self._fs.mkdirs(self._path(folder)):
            raise OSError(f"could not create {folder}")

    def read_text(self, path: str) -> str:
        with closing(self._fs.open(self._path(path))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def write_text(self, path: str, text: str) -> None:
        """Write text to a new file. Fail if the file already exists."""
        with closing(self._fs.create(self._path(path), False)) as stream:
            stream.write(bytearray(text.encode()))

    def rename(self, source: str, target: str, replace: bool = False) -> None:
        """Rename a path in a single operation. Fail if the target exists, unless ``replace`` is set."""
        rename_enum = self._class("org.apache.hadoop.fs.Options$Rename")
        options = self._array(
            rename_enum, [rename_enum.OVERWRITE if replace else rename_enum.NONE]
        )
        context_class = self._class("org.apache.hadoop.fs.FileContext")
        context = context_class.getFileContext(self._fs.getUri(), self._settings)
        context.rename(
            *(self._path(self.absolute(path)) for path in (source, target)), options
        )

    def concatenate(self, parts: Sequence[str], target: str) -> None:
        """Concatenate part files into a new file in the same folder. The part files may be removed.

        No data is copied on file systems with native concat support, such as HDFS.
        """
        if self._fs.hasPathCapability(self._path(target), _CONCAT):
            self._link(parts, target)
        else:
            self._copy(parts, target)

    def _link(self, parts: Sequence[str], target: str) -> None:
        non_empty_parts = [
            part
            for part in map(self._path, parts)
            if self._fs.getFileStatus(part).getLen()
        ]
        self.write_text(target, "")
        if non_empty_parts:
            self._fs.concat(
                self._path(target), self._array(self._path, non_empty_parts)
            )

    def _copy(self, parts: Sequence[str], target: str) -> None:
        with closing(self._fs.create(self._path(target), False)) as sink:
            for part in parts:
                with closing(self._fs.open(self._path(part))) as source:
                    source.transferTo(sink)

    def _class(self, name: str) -> JavaClass:
        return getattr(self._gateway.jvm, name)

    def _array(self, element_class: JavaClass, items: Sequence[object]) -> JavaArray:
        array = self._gateway.new_array(element_class, len(items))
        array[:] = items
        return array


class ManagedFolder:
    """A uniquely named temporary folder. Only folders created by this class are ever deleted."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str) -> None:
        self._files = FileSystem(spark, parent)
        self.path = f"{parent.rstrip('/')}/{prefix}-{uuid4().hex}"
        self._files.make_folder(self.path)

    def __enter__(self) -> str:
        return self.path

    def __exit__(self, *error: object) -> None:
        self._files._fs.delete(self._files._path(self.path), True)

    def keep_until_exit(self) -> str:
        """Mark the folder for deletion on application exit and return its path."""
        self._files._fs.deleteOnExit(self._files._path(self.path))
        return self.path


def input_files(df: DataFrame) -> DataFrame:
    """Return a DataFrame's input paths as a ``file`` column in ``_metadata.file_path`` format.

    The paths are not transferred to Python. They stay in the JVM, whose file index already holds them.
    """
    spark = df.sparkSession
    jvm = df.sparkSession.sparkContext._jvm
    uris = getattr(jvm, "scala.Predef").genericWrapArray(df._jdf.inputFiles()).toList()
    uri_dataset = spark._jsparkSession.createDataset(
        uris, getattr(jvm, "org.apache.spark.sql.Encoders").STRING()
    )
    return DataFrame(uri_dataset, spark).selectExpr(
        r"regexp_replace(value, r'^(\w+):///', '$1:/') AS file"
    )
