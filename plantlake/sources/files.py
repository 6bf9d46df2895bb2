"""List, rename, read and write files through the Hadoop FileSystem API."""

from uuid import uuid4

from pyspark.sql import SparkSession


class HadoopFileSystem:
    """Wrapper around the Hadoop file system for ``root``: local disk, HDFS or an object store."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        hadoop_fs = spark._jvm.org.apache.hadoop.fs
        self._path = hadoop_fs.Path
        self._glob_filter = hadoop_fs.GlobFilter
        self._system = self._path(root).getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def qualified(self, path: str) -> str:
        """Return the fully qualified URI of a path, which resolves the same way on every node."""
        return self._system.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        """Return whether the file or directory exists."""
        return self._system.exists(self._path(path))

    def names_in(self, directory: str, glob: str = "*") -> list[str]:
        """List sorted entry names, skipping hidden ones such as ``_SUCCESS``; empty if the directory is missing."""
        path_filter = self._glob_filter(glob)
        entries = (
            self._system.listStatus(self._path(directory), path_filter)
            if self.exists(directory)
            else []
        )
        return sorted(
            name
            for entry in entries
            if not (name := entry.getPath().getName()).startswith(("_", "."))
        )

    def move(self, source: str, target: str) -> None:
        """Rename a file or directory. Raise if the target already exists."""
        self._system.mkdirs(self._path(target).getParent())
        if self.exists(target) or not self._system.rename(
            self._path(source), self._path(target)
        ):
            raise FileExistsError(f"{target} was written by another job")

    def size(self, path: str) -> int:
        """Return the size in bytes of a file, or of all files under a directory."""
        return self._system.getContentSummary(self._path(path)).getLength()

    def read_text(self, path: str) -> str:
        """Read a UTF-8 text file."""
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, path: str, content: str) -> None:
        """Create a UTF-8 text file."""
        self.create(path, content.encode())

    def create(self, path: str, content: bytes) -> None:
        """Create a file atomically by renaming a temporary file. Raise if it already exists."""
        temp_path = f"{path}.{uuid4().hex}.draft"
        stream = self._system.create(self._path(temp_path), False)
        try:
            stream.write(content)
        finally:
            stream.close()
        self.move(temp_path, path)
