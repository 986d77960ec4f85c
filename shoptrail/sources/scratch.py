"""Scratch storage for intermediate results that must survive executor loss."""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from datetime import date
from functools import cache
from weakref import WeakKeyDictionary

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shoptrail.sources.files import Folder

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_SMALL_READ_BYTES = 8 << 20
_FILES_PER_READ = 32

_materialized_frames: WeakKeyDictionary[DataFrame, tuple[str, str]] = (
    WeakKeyDictionary()
)
_scoped_frames: ContextVar[list[DataFrame] | None] = ContextVar(
    "made_on_the_way", default=None
)


def shared_folder(spark: SparkSession) -> str:
    """The folder that the cluster names in ``spark.checkpoint.dir``.

    Only a local session may go without one; it gets a temporary folder for its lifetime.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    temp_dir = tempfile.mkdtemp(prefix="shoptrail-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    sc.setCheckpointDir(f"file:{temp_dir}")
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory, cleaned up when the application exits."""
    return f"{_intermediate_folder(spark, shared_folder(spark))}/{prefix}-{uuid.uuid4().hex}"


@cache
def _intermediate_folder(spark: SparkSession, parent: str) -> str:
    return Folder(spark, parent).temporary_child("intermediate")


@contextmanager
def session_option(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily set a Spark session config, restoring the previous value on exit."""
    previous_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, previous_value)


@contextmanager
def small_reads(spark: SparkSession) -> Iterator[None]:
    """Limit input partitions to a few MB for jobs that run within this context.

    A task that shuffles to more than 200 partitions buffers all its rows in memory, where they
    take ten or more times their Parquet size. Small files are still combined into one task, and
    row groups are never split.
    """
    open_cost_bytes = _SMALL_READ_BYTES // _FILES_PER_READ
    with (
        session_option(
            spark, "spark.sql.files.maxPartitionBytes", str(_SMALL_READ_BYTES)
        ),
        session_option(spark, "spark.sql.files.openCostInBytes", str(open_cost_bytes)),
    ):
        yield


def materialize(df: DataFrame) -> DataFrame:
    """Write a DataFrame to scratch storage and read it back, so that it is computed only once.

    This truncates the lineage like ``checkpoint()``, but later steps benefit from column
    pruning, and Spark knows the actual size when deciding whether to broadcast. Upstream shuffle
    files are freed immediately. The materialized data is deleted by ``release``, or otherwise
    when the application exits.
    """
    spark = df.sparkSession
    parent = _intermediate_folder(spark, shared_folder(spark))
    name = uuid.uuid4().hex
    with session_option(spark, _SHUFFLE_CLEANUP_CONF, "true"):
        df.write.parquet(f"{parent}/{name}")
    materialized_df = spark.read.schema(df.schema).parquet(f"{parent}/{name}")
    _materialized_frames[materialized_df] = parent, name
    if (intermediate_dfs := _scoped_frames.get()) is not None:
        intermediate_dfs.append(materialized_df)
    return materialized_df


@contextmanager
def for_a_while(
    compute: Callable[..., DataFrame], *arguments: object
) -> Iterator[DataFrame]:
    """Yield the result of ``compute``, then release every DataFrame that it materialized."""
    intermediate_dfs = []
    token = _scoped_frames.set(intermediate_dfs)
    try:
        try:
            df = compute(*arguments)
        finally:
            _scoped_frames.reset(token)
        yield df
    finally:
        release(*intermediate_dfs)


def materialize_result(
    compute: Callable[..., DataFrame], *arguments: object
) -> DataFrame:
    """Materialize the result of ``compute`` and release its intermediate DataFrames."""
    with for_a_while(compute, *arguments) as df:
        return materialize(df)


def release(*dfs: DataFrame) -> None:
    """Delete materialized data that will not be read again, such as a previous iteration's.

    DataFrames that were not returned by ``materialize`` are ignored.
    """
    for df in dfs:
        if df in _materialized_frames:
            parent, name = _materialized_frames.pop(df)
            Folder(df.sparkSession, parent).remove_temporary(name)


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame, e.g. one row per day, that Spark can use without running a job."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def distinct_days(df: DataFrame, column: str) -> list[date]:
    """Return a column's distinct dates in ascending order. Dates are few enough to collect."""
    return sorted(row[0] for row in df.select(column).distinct().collect())
