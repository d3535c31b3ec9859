"""File operations that Spark's readers and writers lack, built on the Hadoop FileSystem API."""

from collections.abc import Iterator
from dataclasses import dataclass

from py4j.java_gateway import is_instance_of
from pyspark.sql import SparkSession


def hadoop_path(spark: SparkSession, name: str) -> tuple:
    """Return the Hadoop ``FileSystem`` and ``Path`` for a path or URI."""
    # Prefix bare names with "./", or Hadoop would parse any text before a colon as a URI scheme.
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(
        name if "/" in name else f"./{name}"
    )
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


@dataclass(frozen=True)
class Location:
    """A file or folder on any file system that the session can access."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path.rstrip('/')}/{name}")

    def exists(self) -> bool:
        """Return whether the path exists."""
        fs, path = self._resolve()
        return fs.exists(path)

    def is_file(self) -> bool:
        """Return whether the path is an existing file."""
        fs, path = self._resolve()
        return fs.isFile(path)

    def is_folder(self) -> bool:
        """Return whether the path is an existing folder."""
        fs, path = self._resolve()
        return fs.isDirectory(path)

    def uri(self) -> str:
        """Return the fully qualified, percent-encoded URI."""
        fs, path = self._resolve()
        return fs.makeQualified(path).toUri().toString()

    def split(self) -> tuple[str, str]:
        """Return the parent folder and the base name."""
        fs, path = self._resolve()
        return fs.makeQualified(path).getParent().toString(), path.getName()

    def size(self) -> int:
        """Return the size in bytes of the file, or of all files under the folder."""
        fs, path = self._resolve()
        return fs.getContentSummary(path).getLength()

    def depth(self) -> int:
        """Return the number of components in the absolute path."""
        fs, path = self._resolve()
        return fs.makeQualified(path).depth()

    def children(self) -> list[str]:
        """List a folder's entry names, sorted. A missing path gives an empty list, and a file gives its own name."""
        fs, path = self._resolve()
        if not fs.exists(path):
            return []
        return sorted(status.getPath().getName() for status in fs.listStatus(path))

    def entries(self) -> Iterator[tuple[str, int | None]]:
        """Yield ``(name, size)`` for each entry in a folder. The size is None for subfolders."""
        fs, path = self._resolve()
        for status in fs.listStatus(path):
            yield status.getPath().getName(), (
                status.getLen() if status.isFile() else None
            )

    def first_data_file(self) -> "Location | None":
        """Return this file, or the first file found under this folder, skipping empty, hidden and metadata files."""
        if self.is_file():
            return self
        names = (
            name
            for name, size in self.entries()
            if size != 0 and not name.startswith((".", "_"))
        )
        return next(
            filter(None, ((self / name).first_data_file() for name in names)), None
        )

    def read_bytes(self, limit: int | None = None) -> bytes:
        """Read a small file in full, or at most the first ``limit`` bytes of any file."""
        fs, path = self._resolve_without_checksums()
        stream = fs.open(path)
        try:
            return bytes(
                stream.readAllBytes() if limit is None else stream.readNBytes(limit)
            )
        finally:
            stream.close()

    def make_folder(self) -> None:
        """Create the folder and any missing parents."""
        fs, path = self._resolve()
        fs.mkdirs(path)

    def write_text(self, text: str) -> None:
        """Write a small file, creating any missing parent folders. Fails if the file already exists."""
        fs, path = self._resolve()
        stream = fs.create(path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def move_over(self, target: "Location") -> None:
        """Rename this file or folder within its file system. A file overwrites any existing file at ``target``.

        The rename is atomic on local disks and HDFS. Checksum files are not moved.
        """
        (fs, path), (_, target_path) = (
            self._resolve_without_checksums(),
            target._resolve(),
        )
        if fs.getUri().getScheme() != "file":
            jvm = self.spark._jvm
            gateway = self.spark.sparkContext._gateway
            rename_enum = getattr(jvm, "org.apache.hadoop.fs.Options$Rename")
            options = gateway.new_array(rename_enum, 1)
            options[0] = rename_enum.OVERWRITE
            jvm.org.apache.hadoop.fs.FileUtil.rename(fs, path, target_path, options)
        elif not fs.rename(path, target_path):
            raise OSError(f"{self.path} could not be renamed to {target.path}")

    def _resolve(self):
        return hadoop_path(self.spark, self.path)

    def _resolve_without_checksums(self):
        fs, path = self._resolve()
        while is_instance_of(
            self.spark.sparkContext._gateway,
            fs,
            "org.apache.hadoop.fs.FilterFileSystem",
        ):
            fs = fs.getRawFileSystem()
        return fs, path
