"""Upserts for Parquet tables, which support neither transactions nor a MERGE statement."""

from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewtrail.operators.sieve import split_by_bloom_filter
from viewtrail.sources.store import Store
from viewtrail.star import USER_BUCKET_COLUMN


@dataclass(frozen=True)
class KeyedTable:
    """A stored table that supports upserts on a unique ``key``, by one writer at a time.

    New data is staged and a pending marker is written before the table is modified, so the next
    writer can complete an interrupted write. Partition values must be dates, numbers or strings
    that need no escaping in a path.
    """

    store: Store
    name: str
    key: tuple[str, ...]
    partition_by: tuple[str, ...]

    def is_loaded(self) -> bool:
        """Complete any interrupted staged write, then return whether the table is fully loaded."""
        interrupted_step = self.finish_staged_change()
        if interrupted_step == "replacing":
            raise RuntimeError(
                f"the last full load of {self.name} didn't finish; run it again"
            )
        return interrupted_step != "creating" and self.store.exists(self.name)

    def open(self) -> DataFrame | None:
        """Read the table's current rows, or return None if it was never fully loaded."""
        return self.store.read(self.name) if self.is_loaded() else None

    def rows(self, where: Column | bool = True) -> DataFrame:
        """Read the rows matching ``where``. Unlike :meth:`open`, raise if the table isn't loaded."""
        if not self.is_loaded():
            raise FileNotFoundError(
                f"{self.store.path(self.name)} has not been loaded yet"
            )
        return self.store.read(self.name, where)

    def in_buckets(self, buckets: Collection[int]) -> DataFrame:
        """Read the rows in the given user buckets."""
        return self.rows(F.col(USER_BUCKET_COLUMN).isin(list(buckets)))

    def rows_like(
        self, lookup_df: DataFrame, join_key: Sequence[str] = ()
    ) -> DataFrame:
        """Read the rows in the partitions of ``lookup_df`` that match it on ``join_key``.

        The join key defaults to the table's key.
        """
        existing_df = self.rows(self._folder().isin(self._partitions_of(lookup_df)))
        join_key = join_key or self.key
        return _null_safe_join(
            split_by_bloom_filter(existing_df, lookup_df, join_key).candidates,
            lookup_df,
            join_key,
            "left_semi",
        )

    def overwrite(self, df: DataFrame, gather: bool = True) -> DataFrame:
        """Overwrite the table without staging, for data that can be recomputed after a failure."""
        if not self.finish_staged_change():
            self._note(step="replacing" if self.store.exists(self.name) else "creating")
        return self._write_all(df, gather)

    def stage(self, df: DataFrame) -> DataFrame:
        """Write ``df`` to the staging table and return it as read back from storage."""
        self.finish_staged_change()
        return self.store.write(self._staging, df)

    def replace_with(self, staged_df: DataFrame, gather: bool = True) -> DataFrame:
        """Overwrite the table with the result of :meth:`stage`, and read it back."""
        self._note(step="loading")
        return self._write_all(staged_df, gather)

    def upsert(
        self, updates_df: DataFrame, deletes_df: DataFrame | None = None
    ) -> None:
        """Delete the rows in ``deletes_df``, then upsert ``updates_df`` by key.

        Only the affected partitions are rewritten, so if a row moves to another partition, its
        old version must be in ``deletes_df``. Both DataFrames are evaluated more than once.
        Retained rows are already grouped by partition, and are copied without a shuffle.
        """
        if not self.is_loaded():
            self.overwrite(updates_df)
            return
        changes_df = (
            updates_df
            if deletes_df is None
            else updates_df.unionByName(deletes_df, allowMissingColumns=True)
        )
        if affected_partitions := self._partitions_of(changes_df):
            existing_df = self.store.read(
                self.name, self._folder().isin(affected_partitions)
            )
            candidates_df, unmatched_df = split_by_bloom_filter(
                existing_df, changes_df, self.key
            )
            merged_df = _null_safe_join(
                candidates_df, changes_df, self.key, "left_anti"
            ).unionByName(updates_df)
            staged_df = self.stage(
                unmatched_df.unionByName(
                    self.store.gathered(merged_df, self.partition_by)
                )
            )
            self._note(step="upserting", partitions=affected_partitions)
            self._write_partitions(staged_df, affected_partitions)

    def revise(self, before_df: DataFrame, after_df: DataFrame) -> None:
        """Replace the stored rows ``before_df`` with ``after_df``, applying only the diff."""
        signed_df = before_df.select(*after_df.columns, F.lit(-1).alias("sign"))
        signed_df = signed_df.union(after_df.withColumn("sign", F.lit(1)))
        diff_df = (
            signed_df.groupBy(*after_df.columns)
            .agg(F.sum("sign").alias("sign"))
            .where("sign <> 0")
        )
        revision_df = self.store.work_table(self._revision, diff_df)
        self.upsert(
            revision_df.where("sign > 0").drop("sign"), revision_df.where("sign < 0")
        )

    def last_revision(self) -> DataFrame:
        """Read the last :meth:`revise` diff. ``sign`` is 1 for inserts and -1 for deletes."""
        return self.store.read_work_table(self._revision)

    def finish_staged_change(self) -> str | None:
        """Complete an interrupted write from staging, or return its step if it wasn't staged."""
        marker = self.store.read_note(self._note_name)
        match marker.get("step"):
            case "loading":
                self._write_all(self.store.read(self._staging))
            case "upserting":
                self._write_partitions(
                    self.store.read(self._staging), marker["partitions"]
                )
            case unstaged_step:
                return unstaged_step
        return None

    def _partitions_of(self, df: DataFrame) -> list[str]:
        """Collect the sorted, distinct partition paths of the rows in ``df``."""
        paths_df = self.store.with_partitions(df, self.partition_by).select(
            self._folder()
        )
        return sorted(path for (path,) in paths_df.distinct().collect())

    def _folder(self) -> Column:
        path_segments = (f"'{column}=' || {column}" for column in self.partition_by)
        return F.expr(f"concat_ws('/', {', '.join(path_segments)})")

    def _write_all(self, df: DataFrame, gather: bool = True) -> DataFrame:
        stored_df = self.store.write(self.name, df, self.partition_by, gather)
        self._note()
        return stored_df

    def _write_partitions(
        self, staged_df: DataFrame, affected_partitions: list[str]
    ) -> None:
        self.store.write_partitions(
            self.name, staged_df, self.partition_by, gather=False
        )
        empty_df = staged_df.limit(0).drop(*self.partition_by)
        for empty_partition in set(affected_partitions) - set(
            self._partitions_of(staged_df)
        ):
            self.store.write(f"{self.name}/{empty_partition}", empty_df)
        self._note()

    def _note(self, **pending: object) -> None:
        self.store.write_note(self._note_name, **pending)

    @property
    def _note_name(self) -> str:
        return f"_pending/{self.name}.json"

    @property
    def _staging(self) -> str:
        return f"_staging/{self.name}"

    @property
    def _revision(self) -> str:
        return f"{self.name}_revision"


def _null_safe_join(
    left_df: DataFrame, right_df: DataFrame, join_key: Sequence[str], how: str
) -> DataFrame:
    """Join to the distinct keys of ``right_df``, comparing keys as a struct so that nulls match."""
    keys_df = right_df.select(F.struct(*join_key).alias("_key")).distinct()
    return left_df.join(keys_df, F.struct(*join_key) == F.col("_key"), how)
