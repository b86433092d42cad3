"""File system operations that the DataFrame API lacks, for any Hadoop-compatible storage."""

from pyspark.sql import SparkSession


class Folder:
    """A directory on shared storage. Names and patterns are relative to it, and `path` is its fully qualified path."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark._jvm
        self._hadoop_path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._root = self._hadoop_path(path)
        self._files = self._root.getFileSystem(spark._jsc.hadoopConfiguration())
        self.path: str = self._files.makeQualified(self._root).toString()

    def _child(self, name: str):
        return self._hadoop_path(self._root, name)

    def exists(self, name: str = ".") -> bool:
        """Return whether `name` exists. Checks the path itself by default."""
        return self._files.exists(self._child(name))

    def is_file(self) -> bool:
        """Return whether the path is a file rather than a directory."""
        return self._files.isFile(self._root)

    def names(self, pattern: str) -> list[str]:
        """Return the entry names that match a glob pattern, or an empty list if the directory does not exist."""
        matches = self._files.globStatus(self._child(pattern))
        if not matches:
            return []
        # Join the paths in the JVM, because fetching thousands of names with one Py4J call each takes seconds.
        paths = self._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(matches)
        listing = self._jvm.scala.Predef.genericWrapArray(paths).mkString("\n")
        return [path.rpartition("/")[2] for path in listing.split("\n")]

    def rename(self, name: str, new_name: str) -> None:
        """Rename an entry, raising `FileExistsError` if the destination exists or the rename fails."""
        if self.exists(new_name) or not self._files.rename(
            self._child(name), self._child(new_name)
        ):
            raise FileExistsError(
                f"Could not create {self.path}/{new_name}; is another job writing there?"
            )

    def touch(self, name: str) -> None:
        """Create an empty file if it does not exist."""
        self._files.createNewFile(self._child(name))

    def create(self, name: str, content: bytes) -> str:
        """Write a new file and return its fully qualified path."""
        stream = self._files.create(self._child(name), False)
        try:
            stream.write(content)
        finally:
            stream.close()
        return f"{self.path}/{name}"

    def remove(self, name: str) -> None:
        """Recursively delete a subdirectory. Callers must only pass names they generated and wrote in this run."""
        self._files.delete(self._child(name), True)
