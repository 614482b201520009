"""The near-repeat (Knox) table: same-category offense pairs by distance and time lag.

The number of pairs is quadratic in the number of reports, so pairs are counted without being
materialized. Each point's reports over a few weeks are stored as a vector of daily counts, and the
outer product of two nearby points' vectors counts their pairs at every lag at once. Cost therefore
scales with the number of distinct points, which is bounded by the area, not the number of reports.
"""

import math
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions.geometry import cell_index
from blotter.operators.bounded import broadcast_if_small
from blotter.operators.fields import select_typed_fields
from blotter.session import get_shuffle_partitions
from blotter.sources.datasets import read_incidents
from blotter.storage import materialize, materialize_with_metrics

_RADII_PER_TILE = 8
_SPOTS_PER_BUNDLE = 100_000
_MAX_TASKS = 50_000
_PAIRS_PER_BLOCK = 100_000

# Target minimum and maximum row counts per part when splitting a skewed tile.
_SMALLEST_PART, _LARGEST_PART = 4_000, 200_000

# Points with more candidate neighbours than this are processed in boxes of up to this many points.
_CROWD = 128

_TILE_KEYS = ["category", "slot", "tile_x", "tile_y"]
_PAIR_COUNT_SCHEMA = (
    "primary_type string, distance_band long, days_apart long, pairs long"
)

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def count_near_repeat_pairs(
    incidents: DataFrame, radius: int = 1000, days: int = 14, band_feet: int = 250
) -> DataFrame:
    """Return exact counts of same-category offense pairs by distance band and days apart.

    Space and time are partitioned into tiles. Each tile includes a copy of its spatial margin and
    of the following days, so tiles can be processed independently. Sparse tiles are batched to
    reduce overhead, and skewed tiles are split to spread their work across all cores.
    """
    daily_counts = materialize(
        select_typed_fields(incidents, ["category", "day_number", "x", "y"])
        .groupBy("category", "day_number", "x", "y")
        .count()
    )
    salted, num_bundles = _in_parts(
        _replicate_to_tiles(daily_counts, radius, days + 1), radius
    )
    part_pair_id = F.col("own_part") * F.col("parts") + F.col("other_part")
    bin_columns = [
        F.col(name).cast("int").alias(name) for name in ("distance_band", "days_apart")
    ]

    def count_bundle_pairs(table: pa.Table) -> pa.Table:
        return _PointBatch(table, radius, days + 1).count_pairs(band_feet)

    return (
        salted.withColumn(
            "bundle",
            F.pmod(F.hash(*_TILE_KEYS) + part_pair_id, F.lit(num_bundles)).cast("int"),
        )
        .repartitionById(min(num_bundles, _MAX_TASKS), "bundle")
        .groupBy("bundle")
        .applyInArrow(count_bundle_pairs, _PAIR_COUNT_SCHEMA)
        .groupBy("primary_type", *bin_columns)
        .agg(F.sum("pairs").alias("pairs"))
        # Same-day pairs were counted twice, once in each direction.
        .withColumn("pairs", F.expr("if(days_apart = 0, pairs div 2, pairs)"))
        .where(F.col("pairs") > 0)
    )


def near_repeat_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count same-category offense pairs within 1,000 feet and two weeks, by distance and lag."""
    return count_near_repeat_pairs(read_incidents(spark, data_dir))


def _replicate_to_tiles(
    daily_counts: DataFrame, radius: int, slot_days: int
) -> DataFrame:
    """Replicate each row to every tile that needs it, with tile-relative coordinates and day.

    ``own`` is true only for the tile that contains the row in both space and time.
    """
    tile_size = radius * _RADII_PER_TILE
    own_slot = cell_index("day_number", slot_days)
    tiled = daily_counts.withColumn("slot", F.explode(F.array(own_slot - 1, own_slot)))
    for axis in ("x", "y"):
        tile_range = (
            cell_index(F.col(axis) + offset, tile_size) for offset in (-radius, radius)
        )
        tiled = tiled.withColumn(f"tile_{axis}", F.explode(F.sequence(*tile_range)))
        tiled = tiled.withColumn(axis, F.col(axis) - F.col(f"tile_{axis}") * tile_size)
    day = F.col("day_number") - F.col("slot") * slot_days
    is_in_tile = (
        (day < slot_days)
        & (F.least("x", "y") >= 0)
        & (F.greatest("x", "y") < tile_size)
    )
    return tiled.select(
        *_TILE_KEYS, "x", "y", day.alias("day"), "count", is_in_tile.alias("own")
    )


def _in_parts(tiled: DataFrame, radius: int) -> tuple[DataFrame, int]:
    """Salt skewed tiles and return the resulting rows and the number of bundles to use.

    A tile is skewed if it exceeds one task's share of the total work. Its sub-cells are hashed into
    ``parts`` buckets. Each (``own_part``, ``other_part``) pair is an independent work unit, so
    replicating the rows k times spreads the work over k squared tasks.
    """
    spark, count = tiled.sparkSession, F.col("count")
    tile_counts = tiled.groupBy(*_TILE_KEYS).agg(
        F.count("*").alias("count"), F.count_if("own").alias("own")
    )
    cost = F.col("own") * F.sqrt(count)
    ((total_rows, max_tile_rows, total_cost),) = tile_counts.agg(
        F.sum(count), F.max(count), F.sum(cost)
    ).collect()
    num_bundles = (total_rows or 0) // _SPOTS_PER_BUNDLE + 1
    if (max_tile_rows or 0) < 2 * _SMALLEST_PART:
        default_parts = dict.fromkeys(["part", "own_part", "other_part"], F.lit(0))
        return tiled.withColumns({**default_parts, "parts": F.lit(1)}), num_bundles

    num_tasks = max(
        get_shuffle_partitions(spark), 4 * spark.sparkContext.defaultParallelism
    )
    balanced_parts = F.least(
        F.ceil(F.sqrt(cost * num_tasks / total_cost)), F.floor(count / _SMALLEST_PART)
    )
    can_skip = (cost == 0) & (count >= 2 * _SMALLEST_PART)
    target_parts = F.when(can_skip, 0).otherwise(
        F.greatest(balanced_parts, F.ceil(count / _LARGEST_PART))
    )
    parts = F.col("parts")
    part = F.col("part")
    partner = F.col("partner")
    skewed_tiles, metrics = materialize_with_metrics(
        tile_counts.select(*_TILE_KEYS, target_parts.alias("parts")).where(parts != 1),
        most=F.max(parts * parts),
    )

    def build_part_pair(own_part: Column, other_part: Column) -> Column:
        return F.struct(own_part.alias("own_part"), other_part.alias("other_part"))

    sub_cell = [cell_index(axis, radius // 16 + 1) for axis in ("x", "y")]
    salted = (
        tiled.join(broadcast_if_small(skewed_tiles), _TILE_KEYS, "left")
        .fillna(1, ["parts"])
        .where(parts > 0)
        .withColumn("part", F.pmod(F.xxhash64(*sub_cell), parts))
        .withColumn("partner", F.explode(F.sequence(F.lit(0), parts - 1)))
        .select(
            "*",
            F.inline(
                F.array_distinct(
                    F.array(
                        build_part_pair(part, partner), build_part_pair(partner, part)
                    )
                )
            ),
        )
    )
    return salted.drop("partner"), max(num_bundles, metrics["most"] or 0)


class _PointBatch:
    """The distinct points in a bundle of work units, with daily counts over two time slots.

    Points are sorted by work unit, then by north-south strip (one radius wide), then by y. A
    point's neighbours therefore fall within three contiguous index ranges.
    """

    def __init__(self, table: pa.Table, radius: int, slot_days: int):
        labels = table["category"].combine_chunks().dictionary_encode()
        pdf = table.drop_columns("category").to_pandas().assign(category=labels.indices)
        tile_size = radius * _RADII_PER_TILE
        self.radius = radius
        self.slot_days = slot_days
        self.labels = labels.dictionary
        self.strip_length = tile_size + 2 * radius

        work_unit_id = pdf.groupby([*_TILE_KEYS, "own_part", "other_part"]).ngroup()
        strip_id = work_unit_id * (_RADII_PER_TILE + 2) + pdf.x // radius + 1
        pdf["position"] = strip_id * self.strip_length + pdf.y + radius
        point_key = pdf.position * radius + pdf.x % radius
        _, first_rows, point_ids = np.unique(
            point_key, return_index=True, return_inverse=True
        )
        self.position, self.category, self.x, self.y = (
            pdf[name].to_numpy()[first_rows]
            for name in ("position", "category", "x", "y")
        )
        # Floating-point multiplication is much faster, and exact as long as sums stay below 2^53.
        dtype = float if int(pdf["count"].sum()) ** 2 < 2**53 else np.int64
        self.daily = np.zeros((len(first_rows), 2 * slot_days), dtype)
        self.daily[point_ids, pdf.day] = pdf["count"]
        self.own = np.unique(point_ids[pdf.own & (pdf.part == pdf.own_part)])
        self.others = np.flatnonzero(
            (pdf.part == pdf.other_part).to_numpy()[first_rows]
        )

    def count_pairs(self, band_feet: int) -> pa.Table:
        """Count pairs whose earlier report is in a tile's first slot, excluding its margin."""
        days = self.slot_days
        num_bands = math.ceil(self.radius / band_feet) + 1
        limits = np.minimum(np.arange(num_bands) * band_feet, self.radius) ** 2
        strip_positions = (
            self.position[self.own, None] + np.array([-1, 0, 1]) * self.strip_length
        )
        starts = np.searchsorted(
            self.position[self.others], strip_positions - self.radius
        )
        ends = np.searchsorted(
            self.position[self.others], strip_positions + self.radius, side="right"
        )
        is_dense = (ends - starts).sum(axis=1) > _CROWD

        day_pair_counts = np.zeros(
            (len(self.labels), num_bands, days, 2 * days), self.daily.dtype
        )
        for a, b in self._candidates(
            self.own[~is_dense], starts[~is_dense], ends[~is_dense]
        ):
            self._add_pairs(day_pair_counts, a, b, limits)
        for box in self._boxes(np.flatnonzero(is_dense)):
            index_ranges = zip(starts[box].min(axis=0), ends[box].max(axis=0))
            candidates = np.concatenate(
                [self.others[start:end] for start, end in index_ranges]
            )
            self._add_box(
                day_pair_counts[self.category[candidates[0]]],
                self.own[box],
                candidates,
                limits,
            )

        lag_counts = [
            day_pair_counts.trace(lag, axis1=2, axis2=3) for lag in range(days)
        ]
        totals = np.stack(lag_counts, axis=2).astype(np.int64)
        shared_points = np.intersect1d(self.own, self.others, assume_unique=True)
        self_pair_counts = self.daily[shared_points, :days].sum(axis=1).astype(np.int64)
        np.subtract.at(totals[:, 0, 0], self.category[shared_points], self_pair_counts)
        category, band, lag = np.nonzero(totals)
        columns = [self.labels.take(category), band, lag, totals[category, band, lag]]
        return pa.table(
            columns, names=["primary_type", "distance_band", "days_apart", "pairs"]
        )

    def _candidates(
        self, point_ids: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield blocks of candidate pairs, matching each point to those in its three ranges."""
        point_ids = point_ids.repeat(3)
        sizes = (ends - starts).ravel()
        ends = ends.ravel()
        split_indexes = (
            np.flatnonzero(np.diff(np.cumsum(sizes) // _PAIRS_PER_BLOCK)) + 1
        )
        for block in np.split(np.arange(len(sizes)), split_indexes):
            a = np.repeat(point_ids[block], sizes[block])
            b = np.repeat(
                ends[block] - sizes[block].cumsum(), sizes[block]
            ) + np.arange(len(a))
            yield a, self.others[b]

    def _add_pairs(
        self, totals: np.ndarray, a: np.ndarray, b: np.ndarray, limits: np.ndarray
    ) -> None:
        bands = np.searchsorted(
            limits, (self.x[a] - self.x[b]) ** 2 + (self.y[a] - self.y[b]) ** 2
        )
        in_radius = bands < len(limits)
        a, b = a[in_radius], b[in_radius]
        bin_ids = self.category[a] * len(limits) + bands[in_radius]
        for bin_id in np.flatnonzero(np.bincount(bin_ids)):
            first_slot_counts = self.daily[a[bin_ids == bin_id], : self.slot_days]
            totals[divmod(bin_id, len(limits))] += (
                first_slot_counts.T @ self.daily[b[bin_ids == bin_id]]
            )

    def _boxes(self, own_indexes: np.ndarray) -> Iterator[np.ndarray]:
        """Group points by strip, then bisect along the longer axis to at most ``_CROWD`` each."""
        strip_ids = self.position[self.own[own_indexes]] // self.strip_length
        stack = np.split(own_indexes, np.flatnonzero(np.diff(strip_ids)) + 1)
        while stack:
            box = stack.pop()
            if len(box) > _CROWD:
                split_coords = max(
                    self.x[self.own[box]], self.y[self.own[box]], key=np.ptp
                )
                stack += np.array_split(box[np.argsort(split_coords)], 2)
            elif len(box):
                yield box

    def _add_box(
        self,
        totals: np.ndarray,
        box: np.ndarray,
        candidates: np.ndarray,
        limits: np.ndarray,
    ) -> None:
        """Add the pair counts between a box and its candidate neighbours to ``totals``.

        Candidates within a distance limit of the entire box need only one product with its total.
        """
        x = self.x[box]
        y = self.y[box]
        other_x = self.x[candidates]
        other_y = self.y[candidates]
        dx, dy = (
            np.stack([coords.min() - p, p - coords.max()])
            for coords, p in ((x, other_x), (y, other_y))
        )
        min_sq_distance = (
            dx.max(axis=0, initial=0) ** 2 + dy.max(axis=0, initial=0) ** 2
        )
        max_sq_distance = dx.min(axis=0) ** 2 + dy.min(axis=0) ** 2
        # Augment the coordinates so that a matrix product gives exact squared distances.
        box_matrix = np.column_stack([x * x + y * y, -2 * x, -2 * y, np.ones(len(box))])
        candidate_matrix = np.stack(
            [np.ones(len(candidates)), other_x, other_y, other_x**2 + other_y**2]
        )
        first_slot_counts = self.daily[box, : self.slot_days]
        previous_cumulative = 0
        for band, limit in enumerate(limits):
            is_partial_overlap = (min_sq_distance <= limit) & (limit < max_sq_distance)
            adjacency = (
                box_matrix @ candidate_matrix[:, is_partial_overlap] <= limit
            ).astype(first_slot_counts.dtype)
            cumulative = (
                first_slot_counts.T
                @ adjacency
                @ self.daily[candidates[is_partial_overlap]]
            )
            cumulative += np.outer(
                first_slot_counts.sum(axis=0),
                self.daily[candidates[max_sq_distance <= limit]].sum(axis=0),
            )
            totals[band] += cumulative - previous_cumulative
            previous_cumulative = cumulative
