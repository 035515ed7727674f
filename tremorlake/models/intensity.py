"""Felt intensity prediction from magnitude and depth, for events without felt reports.

Intensity prediction equations are linear in magnitude and in the log of the distance to the source.
This model derives the distance from depth alone, assuming a site near the epicenter.
"""

from dataclasses import dataclass
from datetime import date

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, hypot, lit, log

from tremorlake.catalog.events import PLAUSIBLE_DEPTHS_KM, PLAUSIBLE_MAGNITUDES
from tremorlake.functions.times import epoch_ms
from tremorlake.workspace import cached

NOT_FELT_INTENSITY = 1.0

_NEAR_SOURCE_KM = 10.0


@dataclass(frozen=True)
class IntensityModel:
    intercept: float
    per_magnitude: float = 0.0
    per_log_distance: float = 0.0

    @classmethod
    def fit(cls, events: DataFrame) -> "IntensityModel":
        """Fit least squares on events with a `cdi`. If there are none, predict "not felt"."""
        features = array_to_vector(array("mag", _log_distance())).alias("features")
        with cached(
            events.dropna(subset=["cdi", "mag", "depth"]).select("cdi", features)
        ) as examples:
            if examples.isEmpty():
                return cls(NOT_FELT_INTENSITY)
            model = LinearRegression(
                labelCol="cdi", solver="normal", regParam=1e-6
            ).fit(examples)
        return cls(model.intercept, *model.coefficients.toArray().tolist())

    def predict(self) -> Column:
        effects = (
            self.per_magnitude * col("mag") + self.per_log_distance * _log_distance()
        )
        return self.intercept + effects


def predict_holdout_intensities(events: DataFrame, cutoff: date) -> DataFrame:
    """Fit on events before `cutoff` and return each holdout event's actual and predicted `cdi`."""
    valid_events = events.filter(
        col("mag").between(*PLAUSIBLE_MAGNITUDES)
        & col("depth").between(*PLAUSIBLE_DEPTHS_KM)
    )
    is_training = col("time_ms") < epoch_ms(cutoff)
    model = IntensityModel.fit(valid_events.filter(is_training))
    return valid_events.filter(~is_training).select(
        "id", "cdi", model.predict().alias("predicted_cdi")
    )


def _log_distance() -> Column:
    return log(hypot("depth", lit(_NEAR_SOURCE_KM)))
