"""Skew-resistant window calculations over groups of any size.

A plain window sends each group to one task, which fails when one cost centre or currency holds a third of the journal.
This module uses a small sample to detect large groups and range-partition them by sort key into slices of similar size.
Windows run per slice, and a table with one row per slice propagates results across slice boundaries. Small groups are
not split.

The sample only determines the boundaries. Every row is included in the calculation, and the result does not depend on
where the boundaries fall.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    lag,
    lead,
    max_by,
    min_by,
    sort_array,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from ledgerfold.operators.joins import lookup
from ledgerfold.operators.search import with_count_below

SLICE_ROWS_SETTING = "spark.ledgerfold.sliceRows"
DEFAULT_SLICE_ROWS = 100_000

# Slice size grows to stay within this limit, which bounds the sample and every broadcast in this module.
MAX_SLICES = 2**16
SAMPLES_PER_SLICE = 8

# A row's slice index within its group, and whether that group is split.
_SLICE = "_slice"
_IS_CUT = "_is_cut"

# Hash of the group key. It sorts faster than the key columns, and Spark cannot reuse a shuffle on a floating-point key.
_GROUP_HASH = "_group_hash"


def get_max_slice_rows(spark: SparkSession) -> int:
    """Return the configured maximum number of rows from one group that a single task should sort."""
    return int(spark.conf.get(SLICE_ROWS_SETTING, str(DEFAULT_SLICE_ROWS)))


@dataclass(frozen=True)
class Slices:
    """Slice boundaries for a table's groups. Build with :meth:`plan`; without ``cuts``, no group is split."""

    group: Sequence[str]
    order: Sequence[str]
    cuts: DataFrame | None = None
    most_cuts: int = 0

    @classmethod
    def plan(
        cls, df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str]
    ) -> Slices:
        """Compute boundaries by counting and sampling ``df``, without shuffling it. ``order_cols`` must be non-null.

        The boundaries suit any table with a similar distribution, so plan on the cheapest one, for example before
        deduplication. They are materialized here, so a retried task assigns its rows to the same slices.
        """
        spark = df.sparkSession
        row_count = df.count()
        rows_per_slice = max(get_max_slice_rows(spark), row_count // MAX_SLICES, 2)
        if row_count <= rows_per_slice:
            return cls(group_cols, order_cols)

        stride = min(SAMPLES_PER_SLICE, rows_per_slice)
        sampled_keys = sort_array(collect_list(_sort_key(order_cols)))
        boundaries_df = (
            df.select(*group_cols, *order_cols)
            .sample(stride / rows_per_slice, seed=0)
            .groupBy(*group_cols)
            .agg(
                F.filter(
                    sampled_keys, lambda _, index: index % stride == stride - 1
                ).alias("_cuts")
            )
            .filter("size(_cuts) > 0")
        )
        cuts = boundaries_df.toArrow()
        if not cuts.num_rows:
            return cls(group_cols, order_cols)
        return cls(
            group_cols,
            order_cols,
            spark.createDataFrame(cuts, boundaries_df.schema),
            max(map(len, cuts["_cuts"])),
        )

    def apply(
        self,
        df: DataFrame,
        transform: Callable[[DataFrame, Slices], DataFrame],
        least_rows: int = 1,
    ) -> DataFrame:
        """Apply a multi-step, per-group ``transform`` to the small and large groups separately.

        Small groups are repartitioned once. Every step that groups by the ``group`` of the slices passed to
        ``transform`` reuses that shuffle. If ``transform`` returns nothing for groups with fewer than ``least_rows``
        rows, those groups can be filtered out first.
        """
        if self.cuts is None:
            return self._apply_whole(df, transform, least_rows)
        skewed_keys = broadcast(self.cuts.select(*self.group))
        small_df, large_df = (
            lookup(df, skewed_keys, self.group, how)
            for how in ("left_anti", "left_semi")
        )
        return self._apply_whole(small_df, transform, least_rows).unionByName(
            transform(large_df, self)
        )

    def running_sums(self, df: DataFrame, sums: Mapping[str, Column]) -> DataFrame:
        """Add a running total for each non-null expression in ``sums``. Tied rows share a total that includes them all."""
        if self.cuts is None:
            return df.withColumns(
                {
                    name: F.sum(value).over(self._window())
                    for name, value in sums.items()
                }
            )

        def sum_to_offset(offset: int) -> Column:
            frame = self._slice_order().rowsBetween(Window.unboundedPreceding, offset)
            return struct(*(F.sum(name).over(frame).alias(name) for name in sums))

        sliced = self._with_slice(df)
        slice_totals = self._per_slice(
            sliced, *(F.sum(value).alias(name) for name, value in sums.items())
        ).select(
            *self.group,
            _SLICE,
            sum_to_offset(-1).alias("_before"),
            sum_to_offset(0).alias("_through"),
        )
        # A hot sort key becomes a boundary. Its rows come last in their slice and take the slice's closing total, so
        # they can be salted across tasks.
        salted = sliced.select(
            *df.columns,
            _SLICE,
            when(col("_on_cut"), spark_partition_id()).alias("_salt"),
        ).withColumns(
            {
                name: F.sum(value).over(self._window(_SLICE, "_salt"))
                for name, value in sums.items()
            }
        )
        totals = (
            f"IF(_salt IS NULL, ifnull(_before.{name}, 0) + {name}, _through.{name}) AS {name}"
            for name in sums
        )
        return self._join_per_slice(salted, slice_totals).selectExpr(
            *df.columns, *totals
        )

    def with_previous(self, df: DataFrame, name: str, value: Column) -> DataFrame:
        """Add the previous row's non-null ``value``, or null for a group's first row. The ordering must have no ties."""
        return self._with_neighbour(df, name, value, lag, max_by)

    def with_next(self, df: DataFrame, name: str, value: Column) -> DataFrame:
        """Add the next row's non-null ``value``, or null for a group's last row. The ordering must have no ties."""
        return self._with_neighbour(df, name, value, lead, min_by)

    def _with_slice(self, df: DataFrame) -> DataFrame:
        """Add ``_SLICE`` and ``_IS_CUT``. Slice n holds the keys above n boundaries, up to and including the next."""
        keyed = lookup(df, broadcast(self.cuts), self.group).withColumn(
            "_key", _sort_key(self.order)
        )
        return with_count_below(
            keyed, _SLICE, "_cuts", "_key", self.most_cuts
        ).selectExpr(
            *df.columns,
            _SLICE,
            f"_cuts IS NOT NULL AS {_IS_CUT}",
            f"get(_cuts, {_SLICE}) <=> _key AS _on_cut",
        )

    def _per_slice(self, sliced: DataFrame, *aggregates: Column) -> DataFrame:
        """Aggregate the large groups to one row per slice, giving at most about twice ``MAX_SLICES`` rows."""
        return sliced.filter(_IS_CUT).groupBy(*self.group, _SLICE).agg(*aggregates)

    def _join_per_slice(
        self, sliced: DataFrame, slice_aggregates: DataFrame
    ) -> DataFrame:
        """Join each row to its slice's aggregates, broadcasting them to avoid a shuffle."""
        return lookup(sliced, broadcast(slice_aggregates), [*self.group, _SLICE])

    def _window(self, *extra_partition_cols: str) -> WindowSpec:
        """Return an ordered window partitioned by the group key and any extra columns."""
        return Window.partitionBy(*self.group, *extra_partition_cols).orderBy(
            *self.order
        )

    def _slice_order(self) -> WindowSpec:
        """Return a window over each group's :meth:`_per_slice` rows, ordered by slice index."""
        return Window.partitionBy(*self.group).orderBy(_SLICE)

    def _apply_whole(
        self, df: DataFrame, transform: Callable, least_rows: int
    ) -> DataFrame:
        partitioned = df.withColumn(_GROUP_HASH, xxhash64(*self.group)).repartition(
            _GROUP_HASH
        )
        if least_rows > 1:
            counted = partitioned.withColumn(
                "_rows", count("*").over(Window.partitionBy(_GROUP_HASH))
            )
            partitioned = counted.filter(col("_rows") >= least_rows).drop("_rows")
        return transform(
            partitioned, Slices((_GROUP_HASH, *self.group), self.order)
        ).drop(_GROUP_HASH)

    def _with_neighbour(
        self,
        df: DataFrame,
        name: str,
        value: Column,
        offset_fn: Callable,
        agg_fn: Callable,
    ) -> DataFrame:
        if self.cuts is None:
            return df.withColumn(name, offset_fn(value).over(self._window()))

        sliced = self._with_slice(df)
        edges = self._per_slice(
            sliced, agg_fn(value, _sort_key(self.order)).alias("_edge")
        )
        adjacent_edges = edges.withColumn(
            "_edge", offset_fn("_edge").over(self._slice_order())
        )
        shifted = sliced.select(
            *df.columns, _SLICE, offset_fn(value).over(self._window(_SLICE)).alias(name)
        )
        return self._join_per_slice(shifted, adjacent_edges).select(
            *df.columns, coalesce(name, "_edge").alias(name)
        )


def _sort_key(order_cols: Sequence[str]) -> Column:
    return struct(*order_cols) if len(order_cols) > 1 else col(order_cols[0])
