"""Classification of events as blasts or natural events.

Blasts are shallow, moderate in magnitude, occur during working hours, and recur at the same sites.
The model is a logistic regression on binned depth, magnitude and solar hour, with a correction per
grid cell for the ratio of observed to expected blasts. Events are pre-aggregated by cell and
combination of bands, so fitting scans the catalog once.
"""

import math
from dataclasses import dataclass
from datetime import date
from itertools import accumulate, islice

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    exp,
    get,
    lit,
    log,
    lower,
    pmod,
    when,
)

from tremorlake.functions.geo import grid_cell, is_valid_coordinate
from tremorlake.functions.numbers import band_of
from tremorlake.functions.times import HOUR_MS, epoch_ms
from tremorlake.schemas import DOUBLE
from tremorlake.workspace import cached, materialize

BLAST_TYPES = ("quarry blast", "explosion")

_BAND_EDGES = {
    "depth_band": (-1, 0, 0.5, 1, 1.5, 2, 3, 4, 6, 10, 20, 50),
    "mag_band": (0.5, 0.75, 1, 1.25, 1.5, 1.75, 2, 2.25, 2.5, 3, 4),
    "hour_band": tuple(range(1, 24)),
}
_RIDGE_PENALTY = 2.0
_SITE_KEY = ["cell_x", "cell_y"]
_SITE_DEGREES = 0.5

# Pseudocount for a class that is absent from the training data.
_EPSILON = 1e-4


def is_blast() -> Column:
    return lower("type").isin(*BLAST_TYPES)


@dataclass(frozen=True)
class BlastModel:
    """Blast classifier whose log-odds sum `intercept`, band weights and a site's `correction`."""

    intercept: float
    weights: dict[str, list[float]]
    sites: DataFrame

    @classmethod
    def fit(cls, events: DataFrame) -> "BlastModel":
        """Fit the model on events with a non-null `type`."""
        counts = materialize(
            _add_features(events.filter(col("type").isNotNull()))
            .groupBy(is_blast().cast(DOUBLE).alias("label"), *_BAND_EDGES, *_SITE_KEY)
            .agg(count("*").alias("events"))
        )
        intercept, weights = _fit_regression(counts)
        observed = F.sum(col("events") * col("label"))
        expected = F.sum(col("events") * _sigmoid(_log_odds(intercept, weights)))
        # Add-one smoothing keeps the correction small for sites with few events.
        correction = log((observed + 1) / (expected + 1)).alias("correction")
        return cls(intercept, weights, counts.groupBy(*_SITE_KEY).agg(correction))

    def with_score(self, events: DataFrame) -> DataFrame:
        """Add `score`, the probability that an event is a blast."""
        log_odds = _log_odds(self.intercept, self.weights) + coalesce(
            "correction", lit(0.0)
        )
        # Safe to broadcast: the grid has only 720 by 361 cells.
        with_corrections = _add_features(events).join(
            broadcast(self.sites), _SITE_KEY, "left"
        )
        return with_corrections.select(
            *events.columns, _sigmoid(log_odds).alias("score")
        )


def score_holdout_events(events: DataFrame, cutoff: date) -> DataFrame:
    """Fit on events before `cutoff` and return the true label and score of each holdout event."""
    labelled = events.dropna(subset=["time_ms", "type"])
    is_training = col("time_ms") < epoch_ms(cutoff)
    scored = BlastModel.fit(labelled.filter(is_training)).with_score(
        labelled.filter(~is_training)
    )
    return scored.select("id", is_blast().alias("is_blast"), "score")


def _add_features(events: DataFrame) -> DataFrame:
    """Add the site's grid cell and the 1-based band indices; missing values map to band 0.

    The hour is derived from the longitude because recent events have no `tz`.
    """
    raw_features = {
        "depth_band": col("depth"),
        "mag_band": col("mag"),
        "hour_band": when(
            is_valid_coordinate(),
            pmod(col("time_ms") / HOUR_MS + col("longitude") / 15, lit(24)),
        ),
    }
    band_cols = {
        name: coalesce(band_of(value, _BAND_EDGES[name]) + 1, lit(0))
        for name, value in raw_features.items()
    }
    site_cols = {
        name: when(is_valid_coordinate(), cell)
        for name, cell in grid_cell(_SITE_DEGREES).items()
    }
    return events.withColumns({**band_cols, **site_cols})


def _fit_regression(counts: DataFrame) -> tuple[float, dict[str, list[float]]]:
    """Fit on thermometer-encoded bands, so regularization keeps adjacent band weights similar."""
    thresholds = [
        (name, band)
        for name, edges in _BAND_EDGES.items()
        for band in range(len(edges) + 1)
    ]
    features = array_to_vector(
        array(*((col(name) > band).cast(DOUBLE) for name, band in thresholds))
    )
    # The bands limit this table to 9100 rows. One sorted partition makes the fit deterministic.
    examples = (
        counts.groupBy("label", *_BAND_EDGES)
        .agg(F.sum("events").alias("events"))
        .repartition(1)
        .sortWithinPartitions("label", *_BAND_EDGES)
        .withColumn("features", features)
    )
    with cached(examples):
        class_counts = dict(examples.groupBy("label").agg(F.sum("events")).collect())
        if len(class_counts) < 2:
            return (
                math.log(
                    (class_counts.get(1, 0) + _EPSILON)
                    / (class_counts.get(0, 0) + _EPSILON)
                ),
                {},
            )
        model = LogisticRegression(
            weightCol="events",
            regParam=_RIDGE_PENALTY / sum(class_counts.values()),
            standardization=False,
            tol=1e-4,
        ).fit(examples)
    increments = iter(model.coefficients.toArray().tolist())
    return model.intercept, {
        name: list(accumulate(islice(increments, len(edges) + 1), initial=0.0))
        for name, edges in _BAND_EDGES.items()
    }


def _log_odds(intercept: float, weights: dict[str, list[float]]) -> Column:
    return sum(
        (get(lit(band_weights), name) for name, band_weights in weights.items()),
        lit(intercept),
    )


def _sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + exp(-log_odds))
