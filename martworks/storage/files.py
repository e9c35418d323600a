"""Small-file utilities built on the Hadoop FileSystem API, for any location Spark can read."""

import uuid

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def _resolve(spark: SparkSession, location: str) -> tuple[JavaObject, JavaObject]:
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def exists(spark: SparkSession, location: str) -> bool:
    fs, path = _resolve(spark, location)
    return fs.exists(path)


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified path, including the file system scheme."""
    fs, path = _resolve(spark, location)
    return fs.makeQualified(path).toString()


def get_modification_time(spark: SparkSession, location: str) -> int:
    """Return the modification time of a file or folder in epoch milliseconds."""
    fs, path = _resolve(spark, location)
    if not fs.exists(path):
        raise FileNotFoundError(f"{location} does not exist")
    return fs.getFileStatus(path).getModificationTime()


def list_files(spark: SparkSession, folder: str) -> list[str]:
    """Return sorted file names (non-recursive), or an empty list if the folder is missing."""
    return _list_entries(spark, folder, want_folders=False)


def list_folders(spark: SparkSession, folder: str) -> list[str]:
    """Return sorted subfolder names (non-recursive), or an empty list if the folder is missing."""
    return _list_entries(spark, folder, want_folders=True)


def _list_entries(spark: SparkSession, folder: str, want_folders: bool) -> list[str]:
    fs, path = _resolve(spark, folder)
    entries = fs.listStatus(path) if fs.exists(path) else []
    return sorted(
        e.getPath().getName() for e in entries if e.isDirectory() == want_folders
    )


def data_file_sizes(spark: SparkSession, folder: str) -> list[int]:
    """Return the size in bytes of each Spark part file in a folder (non-recursive)."""
    fs, path = _resolve(spark, folder)
    part_filter = getattr(spark._jvm, "org.apache.hadoop.fs.GlobFilter")("part-*")
    return [entry.getLen() for entry in fs.listStatus(path, part_filter)]


def read_text(spark: SparkSession, location: str) -> str:
    fs, path = _resolve(spark, location)
    stream = fs.open(path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_text_file(spark: SparkSession, folder: str, name: str, text: str) -> None:
    create_file(spark, folder, name, text.encode())


def create_file(spark: SparkSession, folder: str, name: str, content: bytes) -> None:
    """Create a file atomically. Raise FileExistsError if it already exists."""
    fs, target_path = _resolve(spark, f"{folder}/{name}")
    _, temp_path = _resolve(spark, f"{folder}/.draft-{uuid.uuid4().hex}")
    stream = fs.create(temp_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()
    if fs.exists(target_path) or not fs.rename(temp_path, target_path):
        fs.delete(temp_path, False)
        raise FileExistsError(f"{folder}/{name}")


class ManagedFolder:
    """A new, uniquely named folder, created on first write.

    It cannot contain files from other writers, so it is the only kind of folder that the
    library ever deletes.
    """

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self._spark = spark
        self.name = f"{prefix}_{uuid.uuid4().hex}"
        self.location = f"{parent}/{self.name}"

    def remove(self, subfolder: str | None = None) -> None:
        """Recursively delete the folder or one of its immediate subfolders."""
        location = f"{self.location}/{subfolder}" if subfolder else self.location
        fs, path = _resolve(self._spark, location)
        # Prevent path traversal: after normalization, only a direct child's name can match.
        if subfolder and not (path.getName() == subfolder and fs.isDirectory(path)):
            raise FileNotFoundError(f"{self.location} holds no folder {subfolder!r}")
        fs.delete(path, True)
