"""File system operations that Spark's readers and writers do not expose."""

import re
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from py4j.java_gateway import JavaObject
from pyarrow.fs import FileSystem, S3FileSystem
from pyspark.sql import DataFrame, SparkSession

# Maps PyArrow S3 client arguments to the equivalent Hadoop config keys.
_S3_SETTINGS = {
    "endpoint_override": "fs.s3a.endpoint",
    "region": "fs.s3a.endpoint.region",
    "access_key": "fs.s3a.access.key",
    "secret_key": "fs.s3a.secret.key",
    "session_token": "fs.s3a.session.token",
}


class HadoopPath:
    """A path on any file system that the session can reach, such as HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._hadoop = spark._jvm.org.apache.hadoop.fs
        self._conf = spark._jsparkSession.sessionState().newHadoopConf()
        raw_path = self._hadoop.Path(path)
        self._fs = raw_path.getFileSystem(self._conf)
        self._path = self._fs.makeQualified(raw_path)

    def __str__(self) -> str:
        return self._path.toString()

    def arrow_opener(self) -> Callable[[], tuple[FileSystem, str]]:
        """Return a factory that executors call to get a PyArrow ``(filesystem, path)`` pair."""
        if not str(self).startswith("s3a://"):
            uri = self._path.toUri().toASCIIString()
            return lambda: FileSystem.from_uri(uri)
        s3_options = {
            option: self._conf.get(key) or None for option, key in _S3_SETTINGS.items()
        }
        s3_path = str(self).removeprefix("s3a://")
        return lambda: (S3FileSystem(**s3_options), s3_path)

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def is_file(self) -> bool:
        return self._fs.isFile(self._path)

    def names(self, pattern: str) -> list[str]:
        """Return the sorted names of the directory entries that match a regex.

        Intended for small directories. ``pattern`` must not contain capturing groups.
        """
        if not self.exists():
            return []
        # Fetch the listing as one string, "{folder/a,folder/b}", to avoid a Py4J call per entry.
        paths = self._hadoop.FileUtil.stat2Paths(self._fs.listStatus(self._path))
        listing = self._spark._jvm.org.apache.commons.lang3.ArrayUtils.toString(paths)
        return sorted(re.findall(f"/({pattern})[,}}]", listing))

    def files(self) -> DataFrame:
        """Recursively list the files at this path or glob as a DataFrame with a ``path`` column.

        Empty files are included. As with Spark's readers, the listing stays in the JVM.
        """
        fs, jvm = self._fs, self._spark._jvm
        matches = (
            [fs.getFileStatus(self._path)]
            if self.exists()
            else fs.globStatus(self._path)
        )
        if not matches:
            raise FileNotFoundError(f"{self} does not exist or matches nothing")

        def to_java_list(array: JavaObject) -> JavaObject:
            wrapped = jvm.scala.Predef.genericWrapArray(array)
            return jvm.scala.jdk.javaapi.CollectionConverters.asJava(wrapped)

        list_leaf_statuses = (
            jvm.org.apache.spark.deploy.SparkHadoopUtil.get().listLeafStatuses
        )
        class_tag = jvm.scala.reflect.ClassTag.apply(
            self._hadoop.FileStatus().getClass()
        )
        paths = jvm.java.util.ArrayList()
        for match in matches:
            leaf_statuses = list_leaf_statuses(fs, match).toArray(class_tag)
            paths.addAll(to_java_list(self._hadoop.FileUtil.stat2Paths(leaf_statuses)))
        path_strings = to_java_list(
            jvm.org.apache.commons.lang3.ArrayUtils.toStringArray(paths.toArray())
        )
        encoder = jvm.org.apache.spark.sql.Encoders.STRING()
        jdf = self._spark._jsparkSession.createDataset(path_strings, encoder).toDF()
        return DataFrame(jdf, self._spark).toDF("path")

    def read(self, max_bytes: int = 2**20) -> bytes:
        """Read up to ``max_bytes`` from the start of the file."""
        # Hadoop cannot build the checksum path for a local file with a colon in its name.
        fs = self._fs.getRaw() if self.has_local_colon() else self._fs
        stream = fs.open(self._path)
        try:
            return bytes(stream.readNBytes(max_bytes))
        finally:
            stream.close()

    def has_local_colon(self) -> bool:
        return bool(re.fullmatch("file:.*:[^/]*", str(self), re.DOTALL))

    def make_file(self, content: bytes) -> None:
        """Create a small file, failing if the path already exists."""
        stream = self._fs.create(self._path, False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def make_marker(self) -> None:
        """Create an empty marker file, failing if the path already exists."""
        self.make_file(b"")

    def make_folder(self) -> None:
        """Create a directory, failing if the path already exists."""
        self.require_absent()
        self._fs.mkdirs(self._path)

    def make_temporary_folder(self) -> None:
        """Create a directory that is deleted when the application exits."""
        self.make_folder()
        self._fs.deleteOnExit(self._path)

    @contextmanager
    def as_temporary_folder(self) -> Iterator[None]:
        """Create a directory that is deleted when the context exits."""
        self.make_folder()
        try:
            yield
        finally:
            self._fs.delete(self._path, True)

    def require_absent(self) -> None:
        if self.exists():
            raise FileExistsError(f"{self} already exists")
