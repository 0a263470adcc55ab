"""Folder operations on any file system Spark is configured for (local, HDFS or an object store)."""

import re
import uuid
from contextlib import closing

from pyspark.sql import SparkSession

# Writer options that suppress unused sidecar files: the _SUCCESS marker and, on a local or mounted disk,
# the .crc file next to each data file. Parquet pages have their own checksums.
NO_SIDECAR_FILE_OPTIONS = {
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}


def escape_glob(path: str) -> str:
    """Escape glob metacharacters in a literal path, since Spark's readers treat paths as glob patterns."""
    return re.sub(r"([\\\[\]{}*?])", r"\\\1", path)


class Folder:
    """A folder that supports listing, reading and creating files, but not deletion."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        hadoop_path = self._new_path(path)
        self._fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self.path: str = self._fs.makeQualified(hadoop_path).toString()

    def exists(self, name: str = "") -> bool:
        """Return whether the folder, or the named entry in it, exists."""
        return self._fs.exists(self._resolve(name))

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted paths, relative to the folder, that match a pattern."""
        matches = (
            self._fs.globStatus(self._new_path(f"{escape_glob(self.path)}/{pattern}"))
            or []
        )
        return sorted(
            match.getPath().toString().removeprefix(f"{self.path}/")
            for match in matches
        )

    def touch(self, name: str) -> None:
        """Create an empty marker file unless it exists."""
        self._fs.createNewFile(self._resolve(name))

    def write_text(self, name: str, text: str) -> None:
        """Create a small file by writing to a temporary path and renaming, so readers never see a partial write."""
        temp_path = self._resolve(f"{uuid.uuid4().hex}.draft")
        with closing(self._fs.create(temp_path, False)) as stream:
            stream.write(text.encode())
        if self.exists(name) or not self._fs.rename(temp_path, self._resolve(name)):
            raise FileExistsError(f"{self.path}/{name}")

    def read_text(self, name: str) -> str:
        """Return the text of a small file."""
        with closing(self._fs.open(self._resolve(name))) as stream:
            return stream.readAllBytes().decode()

    def _resolve(self, name: str):
        return self._new_path(f"{self.path}/{name}")


class RunOwnedFolder(Folder):
    """A uniquely named folder created by the current run. A run may only delete folders of this type."""

    def __init__(self, spark: SparkSession, parent: str, label: str) -> None:
        super().__init__(spark, f"{parent}/{label}-{uuid.uuid4().hex}")
        self._fs.mkdirs(self._resolve(""))

    def remove(self, name: str = "") -> None:
        """Remove the folder, or the named entry in it."""
        self._fs.delete(self._resolve(name), True)

    def remove_at_exit(self) -> None:
        """Remove the folder when the Spark application ends."""
        self._fs.deleteOnExit(self._resolve(""))
