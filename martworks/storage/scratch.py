"""Scratch storage for intermediate results that must survive executor loss."""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from martworks.storage.files import ManagedFolder

_scratch_folders: set[ManagedFolder] = set()
_current_call_checkpoints: ContextVar[list[ManagedFolder]] = ContextVar(
    "checkpoints_of_call"
)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`, which every executor can reach.

    Only a single-machine session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="martworks-"))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, prefix: str) -> ManagedFolder:
    folder = ManagedFolder(spark, get_checkpoint_dir(spark), prefix)
    _scratch_folders.add(folder)
    return folder


def scratch_location(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return create_scratch_folder(spark, prefix).location


@contextmanager
def temporary_scratch() -> Iterator[None]:
    """On exit, delete the scratch folders created during the block by any thread of this process.

    DataFrames read these folders lazily, so results must be consumed or saved inside the block.
    """
    existing_folders = set(_scratch_folders)
    try:
        yield
    finally:
        for folder in _scratch_folders - existing_folders:
            _release_scratch_folder(folder)


def _release_scratch_folder(folder: ManagedFolder) -> None:
    folder.remove()
    _scratch_folders.discard(folder)


class Checkpoint:
    """A DataFrame materialized as Parquet in the checkpoint directory and exposed as `rows`.

    Unlike `DataFrame.checkpoint`, this supports column pruning and has accurate size statistics,
    whereas inherited estimates multiply with every join of an iterative job.
    """

    def __init__(self, rows: DataFrame):
        spark = rows.sparkSession
        self._folder = create_scratch_folder(spark, "checkpoint")
        _current_call_checkpoints.get([]).append(self._folder)
        self.location = self._folder.location
        rows.write.parquet(self.location)
        self.rows = spark.read.schema(rows.schema).parquet(self.location)

    def release(self) -> None:
        """Delete the checkpoint files; `rows` cannot be read afterwards."""
        _release_scratch_folder(self._folder)


class AppendOnlyFrame:
    """Rows accumulated across a job's iterations, each written once and all read in one scan."""

    def __init__(self, initial_df: DataFrame):
        self._initial, self._locations = initial_df, []
        self.rows = initial_df

    def add(self, rows: DataFrame) -> DataFrame:
        """Materialize and append `rows`, returning only the newly added rows."""
        checkpoint = Checkpoint(rows)
        self._locations.append(checkpoint.location)
        appended_df = rows.sparkSession.read.schema(rows.schema).parquet(
            *self._locations
        )
        self.rows = self._initial.unionByName(appended_df)
        return checkpoint.rows


def materialize(rows: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame that is read repeatedly or must not be recomputed."""
    return Checkpoint(rows).rows


def releases_scratch(operator: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate an operator to release any checkpoints it creates that its result does not read.

    The result must not read a checkpoint from a subquery, because `inputFiles` omits those files.
    """

    @wraps(operator)
    def wrapper(*args, **kwargs) -> DataFrame:
        created_folders: list[ManagedFolder] = []
        token = _current_call_checkpoints.set(created_folders)
        try:
            result = operator(*args, **kwargs)
        finally:
            _current_call_checkpoints.reset(token)
        input_folder_names = {file.rsplit("/", 2)[-2] for file in result.inputFiles()}
        for folder in created_folders:
            if folder.name in input_folder_names:
                _current_call_checkpoints.get([]).append(folder)
            else:
                _release_scratch_folder(folder)
        return result

    return wrapper


@contextmanager
def checkpointed(rows: DataFrame) -> Iterator[DataFrame]:
    """Checkpoint a DataFrame for the duration of the block."""
    checkpoint = Checkpoint(rows)
    try:
        yield checkpoint.rows
    finally:
        checkpoint.release()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame and unpersist it on exit. Lost partitions are recomputed from lineage."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
