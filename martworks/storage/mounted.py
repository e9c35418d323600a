"""Executor-side text I/O for large numbers of folders on a mounted file system.

Spark's built-in sources are designed for large files. For each small file, the writer may spawn
several processes to set permissions, and the reader lists it on the driver and assigns it an open
cost of several megabytes. This module uses the same file format: UTF-8 lines in numbered part
files, each with a Hadoop checksum file.
"""

import re
import uuid
import zlib
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter
from pathlib import Path

from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martworks.storage import files
from martworks.storage.scratch import checkpointed
from martworks.workers import map_rows

_CHECKSUM_MAGIC = b"crc\0"
_BYTES_PER_CHECKSUM = 512


def mount_path(spark: SparkSession, location: str) -> Path | None:
    """Return the local path of a `file:` location, or None for schemes that may require Hadoop."""
    scheme, _, path = files.qualify_path(spark, location).partition(":")
    return Path(path) if scheme == "file" else None


def write_lines(lines_df: DataFrame, root: Path) -> None:
    """Write each `line` to its new `folder` under `root`. Rows must be sorted by folder.

    Each task writes one part file per folder in its partition. Files are staged and committed only
    after all have been written; output from failed task attempts is never committed.
    """
    staging = files.ManagedFolder(lines_df.sparkSession, f"file:{root}", "_drafts")
    staging_path = root / staging.name

    def write_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        attempt_dir = staging_path / uuid.uuid4().hex
        attempt_dir.mkdir(parents=True)
        file_name = f"part-{TaskContext.get().partitionId():06}.txt"
        for index, (folder, group) in enumerate(groupby(rows, itemgetter(0))):
            staged_file = attempt_dir / str(index)
            with staged_file.open("w", encoding="utf-8", newline="\n") as out:
                out.writelines(f"{line}\n" for _, line in group)
            _checksum_path(staged_file).write_bytes(
                _compute_checksums(staged_file, _BYTES_PER_CHECKSUM)
            )
            yield str(staged_file), str(root / folder / file_name)

    try:
        staged_df = map_rows(
            lines_df.select("folder", "line"),
            write_partition,
            "draft STRING, part STRING",
        )
        with checkpointed(staged_df) as manifest_df:
            map_rows(manifest_df, _commit_part_files, "part STRING").write.save(
                format="noop", mode="append"
            )
    finally:
        staging.remove()


def _commit_part_files(drafts: Iterator[tuple]) -> Iterator[tuple]:
    for paths in drafts:
        staged_file, part_file = map(Path, paths)
        part_file.parent.mkdir(parents=True, exist_ok=True)
        for source, target in (
            (_checksum_path(staged_file), _checksum_path(part_file)),
            (staged_file, part_file),
        ):
            try:
                source.rename(target)
            except FileNotFoundError:
                # Another attempt of this task may have already moved the file.
                if not target.exists():
                    raise
        yield (str(part_file),)


def read_lines(folders_df: DataFrame, root: Path) -> DataFrame:
    """Expand each row to one row per `line` in its `folder` under `root`, with sort key `place`.

    Only the requested folders are listed. A missing folder yields no lines, and a part file with a
    checksum mismatch yields a single null line. A folder's part files are distributed across tasks.
    """

    def list_part_files(rows: Iterator[tuple]) -> Iterator[tuple]:
        for *key, folder in rows:
            for part_file in (root / folder).glob("[!._]*"):
                number_match = re.search(r"\d+", part_file.name)
                yield *key, number_match and int(number_match[0]), str(part_file)

    def read_part_files(rows: Iterator[tuple]) -> Iterator[tuple]:
        for *key, part_file in rows:
            for line_number, line in enumerate(_read_verified_lines(Path(part_file))):
                yield *key, line_number, line

    keys_df = folders_df.drop("folder")
    base_schema = f"{keys_df.schema.toDDL()}, part BIGINT"
    num_partitions = int(
        folders_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    partitioned_df = folders_df.select(*keys_df.columns, "folder").repartition(
        num_partitions, "folder"
    )
    files_df = map_rows(
        partitioned_df, list_part_files, f"{base_schema}, file STRING"
    ).repartition(num_partitions, "file")
    lines_df = map_rows(
        files_df, read_part_files, f"{base_schema}, number BIGINT, line STRING"
    )
    return lines_df.select(
        *keys_df.columns, "line", F.struct("part", "number").alias("place")
    )


def _read_verified_lines(path: Path) -> Iterator[str | None]:
    if _checksum_path(path).exists():
        expected = _checksum_path(path).read_bytes()
        if expected != _compute_checksums(
            path, int.from_bytes(expected[4:8]) or _BYTES_PER_CHECKSUM
        ):
            yield None
            return
    with path.open(encoding="utf-8-sig", errors="replace") as lines:
        yield from (line.removesuffix("\n") for line in lines)


def _checksum_path(path: Path) -> Path:
    return path.with_name(f".{path.name}.crc")


def _compute_checksums(path: Path, chunk_bytes: int) -> bytearray:
    checksums = bytearray(_CHECKSUM_MAGIC + chunk_bytes.to_bytes(4))
    with path.open("rb") as stream:
        while chunk := stream.read(chunk_bytes):
            checksums += zlib.crc32(chunk).to_bytes(4)
    return checksums
