"""File utilities for any file system that Spark supports."""

from pyspark.sql import SparkSession


class Location:
    """A file or directory, accessed using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self.path = path
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._new_path(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def is_file(self) -> bool:
        """Return whether the path exists and is a file."""
        return self._files.isFile(self._path)

    def children(self, pattern: str) -> list[str]:
        """Return the sorted child names matching a glob pattern, or an empty list if this is not a directory."""
        if not self._files.isDirectory(self._path):
            return []
        matches = self._files.globStatus(self._new_path(self._path, pattern))
        return sorted(status.getPath().getName() for status in matches)

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this directory."""
        return self._files.getContentSummary(self._path).getLength()

    def read_text(self) -> str:
        """Read the whole file as text. Intended for small files."""
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, content: str) -> None:
        """Create the file atomically by writing to a temporary path and renaming it."""
        temp_path = self._path.suffix(".draft")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(content.encode())
        finally:
            stream.close()
        if not self._files.rename(temp_path, self._path):
            raise OSError(f"cannot create {self.path}")

    def signature(self) -> str:
        """Return a signature that changes when a file is added, removed or rewritten. Reads only metadata."""
        if self.is_file():
            status = self._files.getFileStatus(self._path)
            return f"{status.getPath().toString()}:{status.getLen()}:{status.getModificationTime()}"
        files_df = (
            self._spark.read.format("binaryFile")
            .option("recursiveFileLookup", True)
            .load(self.path)
        )
        count, digest = files_df.selectExpr(
            "count(*)", "bit_xor(xxhash64(path, length, modificationTime))"
        ).first()
        return f"{count}:{digest}"


def join(base_path: str, *parts: str) -> str:
    """Join path components onto ``base_path``, which may be a URI."""
    return "/".join([str(base_path).rstrip("/"), *parts])
