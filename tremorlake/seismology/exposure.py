"""Count the earlier events that could have triggered each event, without a pairwise self-join.

Each event is inserted into its four nearest cells on each grid, from the finest to the global one.
A cumulative count over time gives the number of events in a cell at any timestamp, and the
difference between two such lookups is the count in a lag bin. The cost is linear in the number of
events, however dense a sequence is.

The timeline is range-partitioned into slices of equal work. An event is replicated once to each
slice that contains its insert or one of its lookups, and a table of per-cell prefix counts supplies
the totals from preceding slices.
"""

import math
from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrow_udf,
    coalesce,
    col,
    cos,
    count_if,
    explode,
    floor,
    greatest,
    lit,
    percentile_approx,
    pmod,
    radians,
    shiftleft,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, BinaryType

from tremorlake.functions.geo import EARTH_RADIUS_KM
from tremorlake.functions.numbers import band_of
from tremorlake.functions.times import DAY_MS
from tremorlake.schemas import BIGINT, record
from tremorlake.workspace import materialize

EVENTS_PER_SLICE = 50_000

_KM_PER_DEGREE = math.radians(EARTH_RADIUS_KM)
_GLOBE_KM2 = 4 * math.pi * EARTH_RADIUS_KM**2
_UNBOUNDED_LAG_MS = 2**61
_SAMPLES_PER_SLICE = 200


@dataclass(frozen=True)
class ExposureBins:
    """The space, time and magnitude bins that discretize one event's influence on another.

    Attributes:
        cells_km: The cell size of each grid, finest first. An event's influence on a grid covers
            its nearest 2x2 cells. An infinite size represents the whole globe.
        lags_days: The ascending bin edges for the time since the earlier event, starting at 0. An
            infinite last edge makes the last bin unbounded.
        magnitudes: The ascending edges between classes of the earlier event's magnitude.
    """

    cells_km: tuple[float, ...] = (15.0, 60.0, 500.0, math.inf)
    lags_days: tuple[float, ...] = (0.0, 0.03, 0.3, 3.0, 30.0, math.inf)
    magnitudes: tuple[float, ...] = (4.0, 5.0, 6.0, 7.0)

    @property
    def shape(self) -> tuple[int, int, int]:
        """The numbers of grids, lag bins and magnitude classes."""
        return len(self.cells_km), len(self.lags_days) - 1, len(self.magnitudes) + 1

    @property
    def areas_km2(self) -> list[float]:
        """The area that an event's influence covers on each grid."""
        return [min((2 * size) ** 2, _GLOBE_KM2) for size in self.cells_km]

    @property
    def lags_ms(self) -> list[int]:
        """The finite lag edges. An infinite edge needs no lookup, as no event precedes it."""
        return [
            int(days * DAY_MS)
            for days in self.lags_days
            if days * DAY_MS < _UNBOUNDED_LAG_MS
        ]

    def magnitude_class(self) -> Column:
        """Return the magnitude class index. Null magnitudes fall in the lowest class."""
        return coalesce(band_of("mag", self.magnitudes), lit(0))


def equal_area_cell(
    size_km: Column, north: Column | float = 0, east: Column | float = 0
) -> Column:
    """Return the id of the cell containing the coordinates, offset by `north` and `east` cells.

    Rows follow parallels and have fewer cells toward the poles, so cell areas are roughly equal.
    """
    degrees = size_km / _KM_PER_DEGREE
    row = floor(col("latitude") / degrees + north)
    num_columns = greatest(
        floor(360 * cos(radians((row + 0.5) * degrees)) / degrees), lit(1)
    )
    column = pmod(floor(col("longitude") / 360 * num_columns + east), num_columns)
    return shiftleft(row, 32) + column


def with_exposure(
    events: DataFrame,
    bins: ExposureBins,
    events_per_slice: int = EVENTS_PER_SLICE,
    as_bytes: bool = False,
) -> DataFrame:
    """Add each event's `cell` on the finest grid, and its `exposure`.

    Exposure is a flat array counting the strictly earlier nearby events per grid, lag bin and
    magnitude class. `events` needs a unique, materialized `event_no`, plus `time_ms`, `latitude`,
    `longitude` and `mag`. `events_per_slice` controls task size and never affects the result.
    With `as_bytes`, the array is serialized to binary, which is cheaper to store and shuffle.
    """
    num_events = events.count()
    # Each event is inserted at most four times per grid, which bounds the counts.
    count_dtype = np.min_scalar_type(4 * num_events)
    parallelism = events.sparkSession.sparkContext.defaultParallelism
    num_slices = max(math.ceil(num_events / events_per_slice), parallelism)
    sampled = events.sample(
        min(1.0, num_slices * _SAMPLES_PER_SLICE / max(num_events, 1)), seed=0
    )
    indexed_events = materialize(
        _assign_slices_and_cells(
            events, bins, _compute_slice_boundaries(sampled, bins, num_slices)
        )
    )

    def group_by_partition(df: DataFrame, partition_id: Column) -> GroupedData:
        keyed = df.withColumn("_task", partition_id.cast("int"))
        return keyed.repartitionById(num_slices, "_task").groupBy("_task")

    slice_counts = (
        group_by_partition(_explode_slices(indexed_events), col("slice"))
        .cogroup(group_by_partition(_carried(indexed_events, bins), col("slice")))
        .applyInArrow(
            lambda slice_events, prefix_counts: _compute_slice_counts(
                slice_events, prefix_counts, bins, count_dtype
            ),
            "event_no bigint, slice int, seen binary",
        )
    )
    events_with_cell = events.withColumn("cell", equal_area_cell(lit(bins.cells_km[0])))
    hash_bucket = pmod(xxhash64(col("event_no").cast(BIGINT)), lit(num_slices))
    return (
        group_by_partition(events_with_cell, hash_bucket)
        .cogroup(group_by_partition(slice_counts, hash_bucket))
        .applyInArrow(
            lambda events, slice_counts: _compute_exposure(
                events, slice_counts, bins, as_bytes
            ),
            record(
                events_with_cell.schema,
                exposure=BinaryType() if as_bytes else ArrayType(BIGINT),
            ),
        )
    )


def to_exposure_matrix(exposure: pa.Array, bins: ExposureBins) -> np.ndarray:
    """Convert list or binary exposure values to a matrix with one row per event."""
    if pa.types.is_list(exposure.type):
        counts = exposure.flatten().to_numpy()
    else:
        counts = _decode_counts(exposure, len(exposure) * math.prod(bins.shape))
    return counts.reshape(-1, math.prod(bins.shape))


def _event_ticks(bins: ExposureBins) -> Column:
    """Return an event's insert time followed by its lookup times, in half-millisecond ticks.

    Lookups sort before inserts with the same timestamp.
    """
    event_tick = col("time_ms") * 2
    return array(event_tick + 1, *(event_tick - 2 * lag for lag in bins.lags_ms))


def _compute_slice_boundaries(
    sampled: DataFrame, bins: ExposureBins, num_slices: int
) -> np.ndarray:
    """Estimate the tick boundaries that balance inserts and lookups across slices."""
    quantiles = [i / num_slices for i in range(num_slices)]
    ticks = sampled.select(explode(_event_ticks(bins)).alias("tick"))
    (starts,) = ticks.agg(percentile_approx("tick", quantiles, 20 * num_slices)).first()
    return np.array(starts or [], np.int64)[1:]


def _assign_slices_and_cells(
    events: DataFrame, bins: ExposureBins, boundaries: np.ndarray
) -> DataFrame:
    """Assign each event the `slices` of its ticks, its `own` cell per grid, and its nearby cells.

    The `around` column holds the nearest 2x2 cells on each grid, or the global grid's single cell.
    """

    @arrow_udf("array<int>")
    def assign_slices(ticks: pa.Array, salts: pa.Array) -> pa.Array:
        first, last = (
            np.searchsorted(boundaries, _lists_to_matrix(ticks), side)
            for side in ("left", "right")
        )
        # The order of equal ticks does not matter, so a hot timestamp can be salted across slices.
        slice_ids = first + salts.to_numpy()[:, None] % (last - first + 1)
        return _matrix_to_lists(slice_ids.astype(np.int32))

    def build_cell_id(grid: int, north: float = 0, east: float = 0) -> Column:
        size = bins.cells_km[grid]
        local_id = (
            equal_area_cell(lit(size), north, east) if size < math.inf else lit(0)
        )
        return local_id.cast(BIGINT) * len(bins.cells_km) + grid

    nearby_cells = (
        build_cell_id(grid, *offset)
        for grid, size in enumerate(bins.cells_km)
        for offset in product((-0.5, 0.5) if size < math.inf else (0,), repeat=2)
    )
    return events.select(
        col("event_no").cast(BIGINT),
        "time_ms",
        bins.magnitude_class().alias("mag_class"),
        assign_slices(_event_ticks(bins), xxhash64("event_no")).alias("slices"),
        array(*map(build_cell_id, range(len(bins.cells_km)))).alias("own"),
        array(*nearby_cells).alias("around"),
    )


def _entry_slice() -> Column:
    """Return the slice in which an event is inserted."""
    return col("slices")[0]


def _explode_slices(indexed_events: DataFrame) -> DataFrame:
    """Explode events to one row per distinct `slice`. Only the insert slice needs `around`."""
    exploded = indexed_events.withColumn("slice", explode(array_distinct("slices")))
    return exploded.withColumn(
        "around", when(col("slice") == _entry_slice(), col("around"))
    )


def _carried(indexed_events: DataFrame, bins: ExposureBins) -> DataFrame:
    """For each `cell` a `slice` uses, count the inserts in preceding slices by magnitude class."""
    inserts = indexed_events.select(
        _entry_slice().alias("slice"), "mag_class", explode("around").alias("cell")
    )
    lookups = _explode_slices(indexed_events).select(
        "slice", explode("own").alias("cell")
    )
    class_counts = {
        f"class_{mag_class}": count_if(col("mag_class") == mag_class)
        for mag_class in range(bins.shape[2])
    }
    preceding_window = (
        Window.partitionBy("cell")
        .orderBy("slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prefix_counts = array(
        *(coalesce(F.sum(name).over(preceding_window), lit(0)) for name in class_counts)
    )
    return (
        inserts.unionByName(lookups, allowMissingColumns=True)
        .groupBy("slice", "cell")
        .agg(*(count.alias(name) for name, count in class_counts.items()))
        .select("slice", "cell", prefix_counts.alias("before"))
    )


def _compute_slice_counts(
    slice_events: pa.Table,
    prefix_counts: pa.Table,
    bins: ExposureBins,
    count_dtype: np.dtype,
) -> pa.Table:
    """Look up the cumulative counts of each event's own cells at its lag edges within one slice.

    The `seen` column holds a serialized `count_dtype` array indexed by edge, grid and class.
    """
    prefix_counts = prefix_counts.sort_by("cell")
    cells = prefix_counts["cell"].to_numpy()
    times = slice_events["time_ms"].to_numpy()
    in_slice = (
        _lists_to_matrix(slice_events["slices"])
        == slice_events["slice"].to_numpy()[:, None]
    )
    inserts = slice_events.filter(in_slice[:, 0])
    insert_times = np.unique(inserts["time_ms"].to_numpy())

    # Concatenate the per-cell timelines so that a single cumulative sum covers all cells.
    cell_starts = np.arange(len(cells)) * (len(insert_times) + 1)
    nearby_starts = cell_starts[
        np.searchsorted(cells, _lists_to_matrix(inserts["around"]))
    ]
    positions = (
        nearby_starts
        + np.searchsorted(insert_times, inserts["time_ms"].to_numpy())[:, None]
    ).ravel()
    order = np.argsort(positions)
    positions = positions[order]
    classes = inserts["mag_class"].to_numpy().repeat(nearby_starts.shape[1])[order]
    running_counts = np.zeros((len(positions) + 1, bins.shape[2]), np.int64)
    running_counts[np.arange(1, len(running_counts)), classes] = 1
    running_counts.cumsum(axis=0, out=running_counts)
    offsets = (
        _lists_to_matrix(prefix_counts["before"])
        - running_counts[np.searchsorted(positions, cell_starts)]
    )

    event_idx, edge_idx = np.nonzero(in_slice[:, 1:])
    cell_idx = np.searchsorted(cells, _lists_to_matrix(slice_events["own"]))[event_idx]
    time_idx = np.searchsorted(
        insert_times, times[event_idx] - np.array(bins.lags_ms)[edge_idx]
    )
    counts = running_counts[
        np.searchsorted(positions, cell_starts[cell_idx] + time_idx[:, None])
    ]
    counts += offsets[cell_idx]
    event_idx, event_starts = np.unique(event_idx, return_index=True)
    serialized = [
        chunk.tobytes()
        for chunk in np.split(counts.astype(count_dtype), event_starts)[1:]
    ]
    event_keys = slice_events.select(["event_no", "slice"]).take(event_idx)
    return event_keys.append_column("seen", pa.array(serialized, pa.binary()))


def _compute_exposure(
    events: pa.Table, slice_counts: pa.Table, bins: ExposureBins, as_bytes: bool
) -> pa.Table:
    """Add `exposure` by differencing each event's cumulative counts, merged across slices."""
    num_grids, num_lag_bins, num_classes = bins.shape
    num_edges = len(bins.lags_ms)
    chunks = slice_counts.sort_by([("event_no", "ascending"), ("slice", "descending")])[
        "seen"
    ]
    counts = _decode_counts(chunks, len(events) * num_edges * num_grids * num_classes)
    cumulative = counts.reshape(
        len(events), num_edges, num_grids, num_classes
    ).swapaxes(1, 2)
    exposure = cumulative[:, :, :num_lag_bins].copy()
    exposure[:, :, : num_edges - 1] -= cumulative[:, :, 1:]
    if as_bytes:
        flat = pa.array([event.tobytes() for event in exposure], pa.binary())
    else:
        flat = _matrix_to_lists(exposure.reshape(len(events), -1).astype(np.int64))
    return (
        events.sort_by("event_no").drop_columns("_task").append_column("exposure", flat)
    )


def _decode_counts(chunks: pa.Array | pa.ChunkedArray, num_values: int) -> np.ndarray:
    """Concatenate binary chunks and decode them as `num_values` fixed-width unsigned integers."""
    data = b"".join(chunks.to_numpy(zero_copy_only=False))
    return np.frombuffer(data, f"u{len(data) // num_values if num_values else 1}")


def _lists_to_matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert equal-length lists to a matrix with one row per list."""
    flat = pc.list_flatten(lists).to_numpy()
    return flat.reshape(len(lists), len(flat) // max(len(lists), 1))


def _matrix_to_lists(matrix: np.ndarray) -> pa.Array:
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())
