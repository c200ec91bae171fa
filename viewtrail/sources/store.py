"""A directory of named Parquet tables on shared storage."""

import json
import logging
import threading
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cached_property
from typing import Any, Self

from py4j.java_gateway import JavaClass, JavaObject
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from viewtrail.functions.clock import utc_date
from viewtrail.runtime import get_checkpoint_dir
from viewtrail.sources.tables import list_visible_entries, write_table
from viewtrail.star import MAX_BUCKET_BITS, USER_BUCKET_COLUMN

log = logging.getLogger(__name__)

# Event tables load incrementally. Each load has its own partitions, so never overwrites another.
LOAD_PARTITION_COLUMNS = ("ingest_date", "load_id")

# Spark config key for a new store's hash bucket count, which is rounded down to a power of two.
NUM_BUCKETS_KEY = "spark.viewtrail.store.buckets"

# A task that writes to more partitions than this would produce too many small files.
_MAX_FILES_PER_TASK = 64

# Placeholder partition values by data type, used to preserve the schema of an empty table.
_PLACEHOLDER_PARTITION_VALUES = {"date": "1970-01-01", "string": "none", "int": "0"}
_LAYOUT_LOCK = threading.Lock()

# Event data is mostly hexadecimal IDs, which Spark's default codec compresses poorly.
_COMPRESSION = "zstd"


def add_load_partition_columns(df: DataFrame, load_id: str) -> DataFrame:
    """Add ``LOAD_PARTITION_COLUMNS`` to a DataFrame that has an ``ingest_ts`` column."""
    return df.withColumns(
        {"ingest_date": utc_date("ingest_ts"), "load_id": F.lit(load_id)}
    )


def new_load_id() -> str:
    """Generate a unique load ID."""
    return f"load-{uuid.uuid4().hex}"


@dataclass(frozen=True)
class Store:
    """The Parquet tables under ``root``. Names starting with an underscore are internal to jobs.

    A table can be partitioned by ``USER_BUCKET_COLUMN``, which is added on write and dropped on
    read.
    """

    spark: SparkSession
    root: str

    @classmethod
    def scratch(cls, spark: SparkSession) -> Self:
        """Create an empty store under the shared checkpoint directory."""
        return cls(spark, f"{get_checkpoint_dir(spark)}/viewtrail-{uuid.uuid4().hex}")

    @classmethod
    @contextmanager
    def temporary(cls, spark: SparkSession) -> Iterator[Self]:
        """Yield a new :meth:`scratch` store and delete it when the ``with`` block exits."""
        store = cls.scratch(spark)
        try:
            yield store
        finally:
            store._files.delete(store._file(""), True)

    def path(self, name: str) -> str:
        """Return a table's path."""
        return f"{self.root}/{name}"

    def location(self, name: str) -> str:
        """Return a table's fully qualified URI, as a catalog resolves relative paths differently."""
        return self._files.makeQualified(self._file(name)).toString()

    def tables(self) -> list[str]:
        """Return the sorted table names."""
        return sorted(filter(self.exists, list_visible_entries(self.spark, self.root)))

    def exists(self, name: str) -> bool:
        """Return whether a table, or one of its partitions, has been written."""
        return any(list_visible_entries(self.spark, self.path(name)))

    def loads(self, name: str) -> set[str]:
        """Return the load IDs in a table partitioned by ``LOAD_PARTITION_COLUMNS``."""
        statuses = self._files.globStatus(self._file(f"{name}/ingest_date=*/load_id=*"))
        return {
            status.getPath().getName().removeprefix("load_id=")
            for status in statuses or ()
        }

    def bucket(self, key: str, split_factor: int = 1) -> Column:
        """Hash a key column into ``split_factor`` times the store's number of buckets."""
        return F.pmod(F.xxhash64(key), self._bucket_count * split_factor).cast("int")

    def needs_gathering(self, partitions_per_bucket: int) -> bool:
        """Return whether this many partitions per bucket need a shuffle to avoid small files."""
        return self._bucket_count * partitions_per_bucket > _MAX_FILES_PER_TASK

    def buckets_of(self, df: DataFrame, key: str, split_factor: int = 1) -> list[int]:
        """Collect the distinct hash buckets of ``key`` in ``df``."""
        return [
            bucket
            for (bucket,) in df.select(self.bucket(key, split_factor))
            .distinct()
            .collect()
        ]

    def with_partitions(self, df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
        """Add ``USER_BUCKET_COLUMN`` if it is one of the partition columns."""
        if USER_BUCKET_COLUMN in partition_by:
            return df.withColumn(USER_BUCKET_COLUMN, self.bucket("user_id"))
        return df

    def gathered(self, df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
        """Rebalance ``df`` so that rows of the same table partition are colocated."""
        bucketed_df = self.with_partitions(df, partition_by)
        return _repartition_for_write(bucketed_df, partition_by).select(*df.columns)

    def read(self, name: str, where: Column | bool = True) -> DataFrame:
        """Read a table, partition columns last. ``where`` may reference ``USER_BUCKET_COLUMN``."""
        return (
            self.spark.read.parquet(self.path(name))
            .where(F.lit(where))
            .drop(USER_BUCKET_COLUMN)
        )

    def write(
        self,
        name: str,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        gather: bool = True,
    ) -> DataFrame:
        """Overwrite a table and return it as read back from storage.

        Set ``gather=False`` to skip the shuffle if ``df`` comes from an identically partitioned
        table.
        """
        bucketed_df = self.with_partitions(df, partition_by)
        output_df = (
            _repartition_for_write(bucketed_df, partition_by) if gather else bucketed_df
        )
        write_table(
            output_df,
            self.path(name),
            "parquet",
            partition_by,
            compression=_COMPRESSION,
        )
        self._keep_schema(name, bucketed_df, partition_by)
        return (
            self.spark.read.schema(df.schema)
            .parquet(self.path(name))
            .select(*df.columns)
        )

    def write_partitions(
        self, name: str, df: DataFrame, partition_by: Sequence[str], gather: bool = True
    ) -> None:
        """Overwrite only the partitions present in ``df`` (dynamic partition overwrite)."""
        bucketed_df = self.with_partitions(df, partition_by)
        output_df = (
            _repartition_for_write(bucketed_df, partition_by) if gather else bucketed_df
        )
        writer = output_df.write.partitionBy(*partition_by).option(
            "compression", _COMPRESSION
        )
        writer.option("partitionOverwriteMode", "dynamic").parquet(
            self.path(name), "overwrite"
        )
        self._keep_schema(name, bucketed_df, partition_by)

    def add_load(self, name: str, df: DataFrame, load_id: str) -> None:
        """Append events to a table idempotently: rerunning a load overwrites its partitions."""
        self.write_partitions(
            name, add_load_partition_columns(df, load_id), LOAD_PARTITION_COLUMNS
        )

    def work_table(self, name: str, df: DataFrame) -> DataFrame:
        """Materialize an intermediate result as a table, which the job's next run overwrites.

        A written table supports column pruning, and Spark broadcasts it only if it is small.
        """
        return self.write(f"_work/{name}", df)

    def read_work_table(self, name: str) -> DataFrame:
        """Read the intermediate result last written by :meth:`work_table` under ``name``."""
        return self.read(f"_work/{name}")

    def report(self, name: str, df: DataFrame) -> DataFrame:
        """Write a job's report to ``_reports/<name>`` and log its first 20 rows."""
        report_df = self.write(f"_reports/{name}", df)
        if log.isEnabledFor(logging.INFO):
            for row in report_df.take(20):
                log.info("%s: %s", name, row.asDict())
        return report_df

    def read_note(self, name: str) -> dict[str, Any]:
        """Read a small JSON metadata file. Return an empty dict if it is missing or truncated."""
        if not self._files.exists(self._file(name)):
            return {}
        stream = self._files.open(self._file(name))
        try:
            payload = bytes(stream.readAllBytes())
        finally:
            stream.close()
        return json.loads(payload) if payload.endswith(b"\n") else {}

    def write_note(self, name: str, **content: Any) -> None:
        """Overwrite a small JSON metadata file."""
        stream = self._files.create(self._file(name), True)
        try:
            stream.write(f"{json.dumps(content)}\n".encode())
        finally:
            stream.close()

    def _keep_schema(
        self, name: str, df: DataFrame, partition_by: Sequence[str]
    ) -> None:
        """Write a placeholder partition if an empty write left no files to read the schema from."""
        if partition_by and not self.exists(name):
            column_types = dict(df.dtypes)
            path_segments = (
                f"{column}={_PLACEHOLDER_PARTITION_VALUES[column_types[column]]}"
                for column in partition_by
            )
            self.write(
                "/".join([name, *path_segments]), df.limit(0).drop(*partition_by)
            )

    def _file(self, name: str) -> JavaObject:
        return self._path_class(self.path(name))

    @cached_property
    def _bucket_count(self) -> int:
        """The bucket count, persisted on first use. The default scales with shuffle partitions."""
        with _LAYOUT_LOCK:
            if not self.read_note("_layout.json"):
                default_buckets = max(
                    int(self.spark.conf.get("spark.sql.shuffle.partitions")) // 64, 2
                )
                requested_buckets = int(
                    self.spark.conf.get(NUM_BUCKETS_KEY, str(default_buckets))
                )
                bucket_bits = min(requested_buckets.bit_length() - 1, MAX_BUCKET_BITS)
                self.write_note("_layout.json", buckets=1 << bucket_bits)
            return self.read_note("_layout.json")["buckets"]

    @cached_property
    def _path_class(self) -> JavaClass:
        return self.spark._jvm.org.apache.hadoop.fs.Path

    @cached_property
    def _files(self) -> JavaObject:
        return self._file("").getFileSystem(self.spark._jsc.hadoopConfiguration())


def _repartition_for_write(df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Rebalance so small partitions get one file each and large ones are split across tasks.

    Client clock skew scatters a few rows across many date partitions. Tables partitioned by load
    skip this shuffle, because they are the widest tables and each load has few partitions.
    """
    if not partition_by or "load_id" in partition_by:
        return df
    return df.hint("rebalance", *partition_by)
