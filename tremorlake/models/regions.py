"""Region prediction from coordinates by nearest-neighbor voting on multi-resolution lattices.

Each training event votes at its eight surrounding lattice points, at spacings from 15 km up to
global scale. A prediction is the majority region at the nearest point of the finest lattice that
has votes there. This keeps the vote as local as the data allows and avoids pairwise comparisons.
"""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, desc, explode, floor, lit, struct

from tremorlake.functions.geo import (
    AXES,
    EARTH_RADIUS_KM,
    is_valid_coordinate,
    unit_vector,
)
from tremorlake.functions.times import epoch_ms
from tremorlake.operators.ranking import first_per_key
from tremorlake.operators.skew import salted_join
from tremorlake.workspace import materialize

_FINEST_SPACING_KM = 15

# With an odd ratio, the nearest coarse point can be derived from the nearest fine point.
_SPACINGS = [3**level for level in range(8)]


@dataclass(frozen=True)
class RegionModel:
    """Region classifier. `majorities` holds the top region of each lattice point with votes."""

    majorities: DataFrame

    @classmethod
    def fit(cls, events: DataFrame) -> "RegionModel":
        """Fit the model on events that have coordinates and a region."""
        votes = (
            events.groupBy(
                "region",
                *(floor(coord).alias(axis) for axis, coord in _lattice_position())
            )
            .count()
            .withColumn("spacing", explode(lit(_SPACINGS)))
        )
        for axis in AXES:
            lower_index = floor(col(axis) / col("spacing"))
            votes = votes.withColumn(axis, explode(array(lower_index, lower_index + 1)))
        point_keys = ["spacing", *AXES]
        vote_counts = votes.groupBy(*point_keys, "region").agg(
            F.sum("count").alias("votes")
        )
        top_regions = first_per_key(vote_counts, point_keys, [desc("votes"), "region"])
        return cls(
            top_regions.select(*point_keys, col("region").alias("predicted_region"))
        )

    def predict(self, events: DataFrame) -> DataFrame:
        """Add `predicted_region`. It is looked up once per finest lattice point, not per event."""
        nearest_coords = (
            floor(coord + 0.5).alias(axis) for axis, coord in _lattice_position()
        )
        snapped_events = events.withColumn("_point", struct(*nearest_coords))
        coarse_coords = {
            axis: floor(col("_point")[axis] / col("spacing") + 0.5) for axis in AXES
        }
        candidates = (
            snapped_events.select("_point")
            .distinct()
            .withColumn("spacing", explode(lit(_SPACINGS)))
            .withColumns(coarse_coords)
            .join(self.majorities, ["spacing", *AXES])
        )
        predictions = first_per_key(candidates, ["_point"], ["spacing"]).select(
            "_point", "predicted_region"
        )
        return salted_join(snapped_events, predictions, ["_point"], "left").drop(
            "_point"
        )


def impute_regions(events: DataFrame, cutoff: date) -> DataFrame:
    """Fit on events before `cutoff` that have a region, and predict the region of all others."""
    is_training = (col("region") != "") & (col("time_ms") < epoch_ms(cutoff))
    valid_events = materialize(
        events.filter(is_valid_coordinate()).select(
            "id",
            "region",
            "latitude",
            "longitude",
            is_training.eqNullSafe(True).alias("trains"),
        )
    )
    model = RegionModel.fit(valid_events.filter("trains"))
    return model.predict(valid_events.filter(~col("trains"))).select(
        "id", "region", "predicted_region"
    )


def _lattice_position() -> list[tuple[str, Column]]:
    """Return an event's coordinate on each axis, in units of the finest lattice spacing."""
    return [
        (axis, coord * (EARTH_RADIUS_KM / _FINEST_SPACING_KM))
        for axis, coord in unit_vector().items()
    ]
