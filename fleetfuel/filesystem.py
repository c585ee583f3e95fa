"""File system operations that the DataFrame API lacks, for any Hadoop-compatible file system."""

import uuid

from pyspark.sql import SparkSession

# Skip the _SUCCESS marker for folders that are only read after their writer has returned or committed them.
NO_SUCCESS_FILE_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}


class HadoopPath:
    """A path on HDFS, an object store or a mounted disk, accessed through Spark's Hadoop client."""

    def __init__(self, spark: SparkSession, location: str):
        self.location = location
        self._spark = spark
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def is_file(self) -> bool:
        return self._fs.isFile(self._path)

    def qualified(self) -> str:
        """Return the fully qualified path, including the file system scheme."""
        return self._fs.makeQualified(self._path).toString()

    def children(self) -> list[str]:
        """Return the sorted names of the entries in this folder."""
        return sorted(
            status.getPath().getName() for status in self._fs.listStatus(self._path)
        )

    def matches(self) -> list[str]:
        """Expand this path as a glob and return the matching paths."""
        return [
            status.getPath().toString()
            for status in self._fs.globStatus(self._path) or ()
        ]

    def last_match(self) -> str | None:
        """Return the name of the last glob match in sort order, or None, without iterating over the matches."""
        statuses = self._fs.globStatus(self._path)
        return statuses[-1].getPath().getName() if statuses else None

    def modified_millis(self) -> int:
        """Return the modification time in epoch milliseconds, or the latest among the matches if this is a glob."""
        statuses = (
            [self._fs.getFileStatus(self._path)]
            if self.exists()
            else self._fs.globStatus(self._path) or ()
        )
        return max((status.getModificationTime() for status in statuses), default=0)

    def total_bytes(self) -> int:
        """Return the size of this file, or the total size of all files under this folder."""
        return self._fs.getContentSummary(self._path).getLength()

    def make_folder(self) -> None:
        self._fs.mkdirs(self._path)

    def read_text(self) -> str:
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Write the text to a new file, failing if the file already exists."""
        stream = self._fs.create(self._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def copy_to(self, destination: str) -> None:
        """Copy this file to ``destination``, overwriting any existing file."""
        target = HadoopPath(self._spark, destination)
        streams = self._fs.open(self._path), target._fs.create(target._path, True)
        getattr(self._spark._jvm, "org.apache.hadoop.io.IOUtils").copyBytes(
            *streams, self._fs.getConf(), True
        )

    def move_to(self, destination: str) -> None:
        """Rename this path to ``destination``, which must not exist."""
        target = HadoopPath(self._spark, destination)
        if target.exists() or not self._fs.rename(self._path, target._path):
            raise FileExistsError(f"cannot move {self.location} to {destination}")


class TemporaryFolder(HadoopPath):
    """A new, uniquely named folder that is deleted on application exit. No other paths are ever deleted."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        super().__init__(spark, f"{parent.rstrip('/')}/{prefix}-{uuid.uuid4().hex}")
        self.make_folder()
        self._fs.deleteOnExit(self._path)

    def remove(self) -> None:
        self._fs.cancelDeleteOnExit(self._path)
        self._fs.delete(self._path, True)
