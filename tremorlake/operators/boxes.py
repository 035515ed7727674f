"""Spatiotemporal points, search ranges, and bounding boxes that partition the points.

A point has an `id`, a `time_ms`, coordinates `x`, `y`, `z` on the unit sphere, and a `grade`: a
comparison attribute such as magnitude or network. A box is identified by a 64-bit hash in the
`box` column.
"""

from dataclasses import dataclass
from itertools import pairwise
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    floor,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    try_divide,
    when,
    xxhash64,
)
from pyspark.sql.types import NumericType

from tremorlake.functions.geo import (
    AXES,
    chord_length,
    is_valid_coordinate,
    unit_vector,
)
from tremorlake.functions.numbers import band_of
from tremorlake.operators.skew import salted_join
from tremorlake.workspace import materialize

MEASURES = ("time_ms", *AXES, "grade")
POINT = ("id", *MEASURES)

# The dimensions a box can be split on, and the number of buckets for each (per axis for space).
TIME, SPACE, GRADE = "time", "space", "grade"
_SLOTS = {TIME: 16, SPACE: 4, GRADE: 16}

# Initial box width as a multiple of the search range, so that each range overlaps few boxes.
_BOX_SCALE = 2


@dataclass(frozen=True)
class PartnerRange:
    """The range join conditions a point must meet to be a partner of a probe point.

    Attributes:
        radius_km: The maximum great-circle distance.
        edges_ms: Ascending offsets of a partner's time from the probe's. Band i is the interval
            [edge i, edge i + 1). No band may contain both negative and positive offsets.
        grade: How the partner's grade must compare with the probe's.
    """

    radius_km: float
    edges_ms: tuple[int, ...]
    grade: Literal["lower", "higher", "other"]

    def __post_init__(self) -> None:
        if any(start < 0 < end - 1 for start, end in pairwise(self.edges_ms)):
            raise ValueError("A band must lie on one side of the probe's time")

    @property
    def bands(self) -> range:
        return range(len(self.edges_ms) - 1)

    def band_of(self, offset: Column) -> Column:
        """Return an offset's band index: -1 if below the range, `len(bands)` if above it."""
        return band_of(offset, self.edges_ms) - 1

    def covers(self, squared_chord: Column) -> Column:
        return squared_chord <= chord_length(self.radius_km) ** 2

    def admits(
        self, probe_grade: Column, low: Column, high: Column
    ) -> tuple[Column, Column]:
        """Return whether any, and whether all, grades in [`low`, `high`] qualify for the probe."""
        return {
            "lower": (low < probe_grade, high < probe_grade),
            "higher": (high > probe_grade, low > probe_grade),
            "other": (
                (low != probe_grade) | (high != probe_grade),
                (high < probe_grade) | (low > probe_grade),
            ),
        }[self.grade]


def as_points(events: DataFrame, grade: str) -> DataFrame:
    """Materialize events as points, dropping any without a time, valid coordinates or `grade`."""
    valid_events = events.dropna(subset=["time_ms", grade]).filter(
        is_valid_coordinate()
    )
    return materialize(
        valid_events.withColumns({**unit_vector(), "grade": col(grade)}).select(*POINT)
    )


def initial_box(search_range: PartnerRange) -> Column:
    """Return the ID of the initial box that contains a point."""
    return xxhash64(
        *(
            floor(col(name) / width)
            for name, _, _, width in _grid_dimensions(search_range)
        )
    )


def explode_to_boxes_in_range(
    points: DataFrame, search_range: PartnerRange, as_partners: bool = False
) -> DataFrame:
    """Explode each point into one row per initial box that its search range overlaps.

    With `as_partners`, reverse the range to get the boxes whose probes could match the point.
    """
    for name, min_offset, max_offset, width in _grid_dimensions(search_range):
        offsets = (
            (-max_offset, -min_offset) if as_partners else (min_offset, max_offset)
        )
        buckets = sequence(*(floor((col(name) + offset) / width) for offset in offsets))
        points = points.withColumn(f"slot_{name}", explode(buckets))
    box_id = xxhash64(*(f"slot_{name}" for name, *_ in _grid_dimensions(search_range)))
    return points.select(*POINT, box_id.alias("box"))


def bounds() -> list[Column]:
    """Return the `low_<measure>` and `high_<measure>` aggregates of a minimum bounding box."""
    lows = (F.min(name).alias(f"low_{name}") for name in MEASURES)
    highs = (F.max(name).alias(f"high_{name}") for name in MEASURES)
    return [*lows, *highs]


def cut(members: DataFrame, cuts: DataFrame) -> DataFrame:
    """Reassign points from their `parent` box to a child box, once per split of the parent.

    `cuts` has one row per `box` and split dimension (`side`), with the box's bounds. The minimum
    and maximum points on that dimension go to different children, so repeated splitting terminates.
    """

    def extent(name: str) -> Column:
        return col(f"high_{name}") - col(f"low_{name}")

    def bucket_index(name: str, width: Column, dimension: str) -> Column:
        fraction = try_divide(col(name) - col(f"low_{name}"), width)
        return least(floor(fraction * _SLOTS[dimension]), lit(_SLOTS[dimension] - 1))

    if isinstance(members.schema["grade"].dataType, NumericType):
        grade_bucket = bucket_index("grade", extent("grade"), GRADE)
    else:
        grade_bucket = pmod(xxhash64("grade", "box"), lit(_SLOTS[GRADE]))
    max_extent = greatest(*map(extent, AXES))
    bucket = (
        when(col("side") == TIME, bucket_index("time_ms", extent("time_ms"), TIME))
        .when(
            col("side") == SPACE,
            xxhash64(*(bucket_index(axis, max_extent, SPACE) for axis in AXES)),
        )
        .otherwise(grade_bucket)
    )
    child_box = xxhash64("box", "side", bucket).alias("box")
    points_to_split = salted_join(members.select(*POINT, "box"), cuts, ["box"])
    return points_to_split.select(*POINT, col("box").alias("parent"), "side", child_box)


def squared_length(x: Column, y: Column, z: Column) -> Column:
    return x * x + y * y + z * z


def _grid_dimensions(
    search_range: PartnerRange,
) -> list[tuple[str, float, float, float]]:
    """Return (column name, min offset, max offset, initial box width) for each dimension."""
    radius = chord_length(search_range.radius_km) * (1 + 1e-9)
    spans = [("time_ms", search_range.edges_ms[0], search_range.edges_ms[-1])]
    spans += [(axis, -radius, radius) for axis in AXES]
    return [
        (name, min_offset, max_offset, _BOX_SCALE * (max_offset - min_offset))
        for name, min_offset, max_offset in spans
    ]
