"""File system operations missing from the DataFrame API, implemented with the Hadoop FileSystem API.

Using Hadoop supports every location that Spark can read, with the same credentials.
"""

import re
import uuid
from collections.abc import Iterator
from contextlib import AbstractContextManager, closing
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

from tickermart.session import use_default_settings

ENTRIES_PER_PAGE = 50_000

# Estimated cost of opening a file, in bytes, used when Spark packs files into input partitions.
_OPEN_COST_BYTES = 16 * 1024

# Object stores have no atomic rename, but uploads become visible atomically and can fail if the key exists.
_OBJECT_STORES = ("s3:", "s3a:", "gs:")


def escape_glob(location: str) -> str:
    """Escape glob characters so that Spark readers treat the path literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", location)


def use_small_file_settings(spark: SparkSession) -> AbstractContextManager:
    """Tune Spark for small files. By default it runs a listing task per file and a read task per 32 files."""
    settings = {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": spark.sparkContext.defaultParallelism,
        "spark.sql.files.openCostInBytes": _OPEN_COST_BYTES,
    }
    return use_default_settings(spark, settings)


class Entry(NamedTuple):
    name: str
    size: int
    modified_millis: int
    is_file: bool


class Folder:
    """A folder on any Hadoop-compatible file system. It does not have to exist yet."""

    def __init__(self, spark: SparkSession, location: str):
        self._jvm = spark._jvm
        self._conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._new_path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        path = self._new_path(str(location))
        self._fs = path.getFileSystem(self._conf)
        self.uri = self._fs.makeQualified(path).toString()

    @property
    def encoded_path(self) -> str:
        """The URL-encoded folder path, as it appears in Spark's `_metadata.file_path`."""
        return self._path().toUri().getRawPath().rstrip("/")

    def _path(self, name: str = ""):
        return self._new_path(f"{self.uri}/{name}")

    def create(self) -> None:
        self._fs.mkdirs(self._path())

    def exists(self, name: str = "") -> bool:
        """Return whether the named file exists, or the folder itself if no name is given."""
        return self._fs.exists(self._path(name))

    def entries(self) -> Iterator[Entry]:
        """Yield direct children in arbitrary order, fetched in pages. Yield nothing if the folder is missing."""
        if not self.exists():
            return
        # Fetch each attribute for a whole page at once; a JVM call per file would take minutes.
        commons = getattr(self._jvm, "org.apache.commons.collections4")
        iterators = commons.IteratorUtils
        collections = commons.CollectionUtils
        transformers = commons.TransformerUtils
        string_utils = getattr(self._jvm, "org.apache.hadoop.util.StringUtils")

        def invoke_all(objects, method):
            return collections.collect(objects, transformers.invokerTransformer(method))

        def fetch_strings(objects, method):
            return string_utils.join("/", invoke_all(objects, method)).split("/")

        statuses = iterators.getIterator(self._fs.listStatus(self._path()))
        while statuses.hasNext():
            page = iterators.toList(
                iterators.boundedIterator(statuses, ENTRIES_PER_PAGE)
            )
            columns = [
                fetch_strings(page, method)
                for method in ("getLen", "getModificationTime", "isFile")
            ]
            for name, size, mtime, is_file in zip(
                fetch_strings(invoke_all(page, "getPath"), "getName"),
                *columns,
                strict=True,
            ):
                yield Entry(name, int(size), int(mtime), is_file == "true")

    def rename(self, name: str, new_name: str) -> None:
        if not self._fs.rename(self._path(name), self._path(new_name)):
            raise OSError(f"{name} in {self.uri} could not be renamed to {new_name}.")

    def read_text(self, name: str) -> str:
        with closing(self._fs.open(self._path(name))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def publish_text(self, name: str, text: str) -> bool:
        """Atomically create a file, or return False if it exists. Only one concurrent writer succeeds."""
        try:
            if self.uri.startswith(_OBJECT_STORES):
                self._create(name, text)
                return True
            temp_name = f".draft-{uuid.uuid4().hex}"
            self._create(temp_name, text)
            try:
                return self._claim(temp_name, name)
            finally:
                self._fs.delete(self._path(temp_name), False)
        except Py4JJavaError:
            if self.exists(name):
                return False
            raise

    def _create(self, name: str, text: str) -> None:
        with closing(self._fs.create(self._path(name), False)) as stream:
            stream.write(text.encode())

    def _claim(self, temp_name: str, name: str) -> bool:
        """Publish the temp file as `name` without overwriting. On distributed file systems, rename guarantees this."""
        if not self.uri.startswith("file:"):
            return self._fs.rename(self._path(temp_name), self._path(name))
        # On the local file system, rename overwrites an existing file, whereas creating a hard link fails.
        link, target = (
            self._fs.pathToFile(self._path(file_name))
            for file_name in (name, temp_name)
        )
        self._jvm.java.nio.file.Files.createLink(link.toPath(), target.toPath())
        return True
