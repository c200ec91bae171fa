"""Per-key window functions that stay parallel under data skew.

A standard window sorts all rows of a key in one task, and a shared account or a bot can make up
a third of a table. This module splits such hot keys into consecutive chunks by range
partitioning on the full sort order, which also splits rows with the same timestamp. Windows run
within each chunk, and one summary row per chunk propagates values across chunk boundaries. Other
keys form a single chunk, and without hot keys the query plan matches a standard window.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from viewtrail.operators.skew import detect_hot_slots, get_shuffle_partitions
from viewtrail.runtime import materialize

_CHUNK_COLUMN = "_piece"
_UNSPLIT_CHUNK = -1


@dataclass(frozen=True)
class OrderedRows:
    """Rows partitioned by ``keys`` and sorted by ``order``. Chained steps share one shuffle."""

    rows: DataFrame
    keys: tuple[str, ...]
    order: tuple[str, ...]
    has_cuts: bool

    @classmethod
    def of(cls, df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> Self:
        """Split the hot keys of ``df`` into chunks. ``order`` must be unique within each key.

        This scans ``df`` more than once, so pass a stored table or a materialized DataFrame.
        """
        is_hot = detect_hot_slots(df, keys)
        chunked_df = df.withColumn(_CHUNK_COLUMN, F.lit(_UNSPLIT_CHUNK))
        if is_hot is not None:
            hot_df = df.where(is_hot).repartitionByRange(
                get_shuffle_partitions(df), *keys, *order
            )
            # Range bounds are sampled, so materialize the chunks to keep their assignment stable.
            hot_chunks = materialize(
                hot_df.withColumn(_CHUNK_COLUMN, F.spark_partition_id())
            )
            chunked_df = chunked_df.where(~is_hot).unionByName(hot_chunks)
        return cls(chunked_df, tuple(keys), tuple(order), is_hot is not None)

    def frame(self) -> DataFrame:
        """Return the DataFrame with all added columns, without the internal chunk column."""
        return self.rows.drop(_CHUNK_COLUMN)

    def transform(self, func: Callable[[DataFrame], DataFrame]) -> Self:
        """Apply ``func`` to add columns or filter rows between window operations."""
        return replace(self, rows=func(self.rows))

    def previous(self, name: str, *columns: Column | str) -> Self:
        """Add a struct of ``columns`` from the key's previous row, or null for the first row."""
        return self._neighbour(name, F.struct(*columns), F.lag, F.max_by)

    def following(self, name: str, *columns: Column | str) -> Self:
        """Add a struct of ``columns`` from the key's next row, or null for the last row."""
        return self._neighbour(name, F.struct(*columns), F.lead, F.min_by)

    def running_totals(self, **amounts: Column) -> Self:
        """Add the per-key cumulative sum of each non-null amount, including the current row."""
        return self._stitched(
            amounts,
            within_piece=lambda amount, window: F.sum(amount).over(
                _cumulative_window(window, 0)
            ),
            summary=F.sum,
            across_pieces=lambda total, window: F.sum(total).over(
                _cumulative_window(window, -1)
            ),
            combine=lambda local_total, prior_total: local_total
            + F.zeroifnull(prior_total),
        )

    def carry_forward(self, **values: Column) -> Self:
        """Forward-fill each value with the key's latest non-null value, like an as-of join."""
        sort_key = F.struct(*self.order)
        return self._stitched(
            values,
            within_piece=lambda value, window: F.last(value, True).over(
                _cumulative_window(window, 0)
            ),
            summary=lambda value: F.max_by(value, F.when(value.isNotNull(), sort_key)),
            across_pieces=lambda value, window: F.last(value, True).over(
                _cumulative_window(window, -1)
            ),
            combine=F.coalesce,
        )

    def _neighbour(
        self, name: str, row_struct: Column, offset_fn: Callable, boundary_agg: Callable
    ) -> Self:
        def shift(value: Column, window: WindowSpec) -> Column:
            return offset_fn(value).over(window)

        sort_key = F.struct(*self.order)
        return self._stitched(
            {name: row_struct},
            shift,
            lambda v: boundary_agg(v, sort_key),
            shift,
            F.coalesce,
        )

    def _stitched(
        self,
        values: Mapping[str, Column],
        within_piece: Callable[[Column, WindowSpec], Column],
        summary: Callable[[Column], Column],
        across_pieces: Callable[[Column, WindowSpec], Column],
        combine: Callable[[Column, Column], Column],
    ) -> Self:
        """Add a window column per value, merging in the summaries of the key's other chunks."""
        chunk_keys = (*self.keys, _CHUNK_COLUMN) if self.has_cuts else self.keys
        chunk_window = Window.partitionBy(*chunk_keys).orderBy(*self.order)
        windowed_df = self.rows.withColumns(
            {n: within_piece(v, chunk_window) for n, v in values.items()}
        )
        if not self.has_cuts:
            return replace(self, rows=windowed_df)

        join_key = F.struct(*chunk_keys)
        key_window = Window.partitionBy(*self.keys)
        carryover_cols = [
            across_pieces(F.col(n), key_window.orderBy(_CHUNK_COLUMN)).alias(n)
            for n in values
        ]
        carryover_df = (
            self.rows.where(F.col(_CHUNK_COLUMN) != _UNSPLIT_CHUNK)
            .groupBy(*chunk_keys)
            .agg(*(summary(value).alias(name) for name, value in values.items()))
            .withColumns(
                {
                    "_in": F.struct(*carryover_cols),
                    "_pieces": F.count("*").over(key_window),
                }
            )
            .where("_pieces > 1")
            .select(join_key.alias("_to"), "_in")
        )
        # Safe to broadcast: each chunk borders a range boundary, and those are fewer than shuffle partitions.
        joined_df = windowed_df.join(
            F.broadcast(carryover_df), join_key == F.col("_to"), "left"
        )
        merged_df = joined_df.withColumns(
            {n: combine(F.col(n), F.col("_in")[n]) for n in values}
        )
        return replace(self, rows=merged_df.drop("_to", "_in"))


def _cumulative_window(window: WindowSpec, end_offset: int) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, end_offset)
