"""A thin wrapper around the Hadoop FileSystem API, for any storage that Spark is configured to use."""

from collections import Counter
from contextlib import closing

from pyspark.sql import SparkSession


class Folder:
    """A path on any Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, path: str):
        sc = spark.sparkContext
        self.path = path
        self._jvm = sc._jvm
        self._path = getattr(self._jvm, "org.apache.hadoop.fs.Path")(path)
        self._files = self._path.getFileSystem(sc._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        """Return whether the path exists."""
        return self._files.exists(self._path)

    def qualified(self) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._files.makeQualified(self._path).toString()

    def names(self, prefix: str = "") -> list[str]:
        """List the names of direct children starting with ``prefix``. Empty if the directory doesn't exist."""
        if not self.exists():
            return []
        glob_filter = getattr(self._jvm, "org.apache.hadoop.fs.GlobFilter")(
            f"{prefix}*"
        )
        return [
            status.getPath().getName()
            for status in self._files.listStatus(self._path, glob_filter)
        ]

    def sizes(self, pattern: str) -> dict[str, int]:
        """Return the size in bytes of each subdirectory matching a glob pattern, keyed by relative path."""
        sizes, depth = Counter(), pattern.count("/") + 1
        for status in self._files.globStatus(self._inner(f"{pattern}/*")) or ():
            sizes[
                "/".join(status.getPath().toString().split("/")[-depth - 1 : -1])
            ] += status.getLen()
        return sizes

    def read_text(self, name: str) -> str:
        """Read a small text file from the directory."""
        with closing(self._files.open(self._inner(name))) as stream:
            return stream.readAllBytes().decode()

    def write_text(self, name: str, text: str) -> None:
        """Write a small text file to the directory. Fails if the file already exists."""
        with closing(self._files.create(self._inner(name), False)) as stream:
            stream.write(text.encode())

    def create(self) -> None:
        """Create the directory and any missing parents."""
        if not self._files.mkdirs(self._path):
            raise OSError(f"could not create {self.path}")

    def rename(self, target: "Folder") -> None:
        """Rename the directory to ``target``, which must not exist."""
        if target.exists() or not self._files.rename(self._path, target._path):
            raise OSError(f"could not rename {self.path} to {target.path}")

    def discard(self) -> None:
        """Delete the directory recursively. Use only on scratch directories created by this run."""
        self._files.delete(self._path, True)

    def _inner(self, name: str) -> object:
        return getattr(self._jvm, "org.apache.hadoop.fs.Path")(self._path, name)
