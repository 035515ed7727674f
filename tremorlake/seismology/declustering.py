"""Stochastic declustering: estimate the probability that each event is background, not triggered.

The probability is the background rate divided by the model's total rate at the event. See Zhuang,
Ogata and Vere-Jones, "Stochastic declustering of space-time earthquake occurrences", 2002.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    monotonically_increasing_id,
    shiftrightunsigned,
    when,
    xxhash64,
)

from tremorlake.functions.geo import is_valid_coordinate
from tremorlake.functions.times import from_epoch_ms
from tremorlake.operators.skew import salted_join
from tremorlake.seismology.exposure import ExposureBins, with_exposure
from tremorlake.seismology.triggering import TriggeringModel, fit_triggering_model
from tremorlake.workspace import materialize


@dataclass(frozen=True)
class DeclusteringResult:
    """A fitted triggering model and its scored events."""

    model: TriggeringModel
    events: DataFrame


def decluster(
    events: DataFrame, bins: ExposureBins = ExposureBins(), seed: int = 0
) -> DeclusteringResult:
    """Fit the model on events with a time and valid coordinates, and return it with all events.

    Each event gets its background and triggered rates, `background_probability`, and
    `is_background`, a deterministic Bernoulli sample that defines the declustered catalog.
    These are null for events without a time or valid coordinates; see `unscored_because` for why.
    """
    unscored_reason = when(col("time_ms").isNull(), "no_time").when(
        ~coalesce(is_valid_coordinate(), lit(False)), "no_position"
    )
    indexed_df = materialize(
        events.select("id", "time_ms", "mag", "latitude", "longitude").withColumns(
            {
                "event_no": monotonically_increasing_id(),
                "unscored_because": unscored_reason,
            }
        )
    )
    is_scorable = col("unscored_because").isNull()
    exposure_df = materialize(
        with_exposure(indexed_df.filter(is_scorable), bins, as_bytes=True)
    )
    model, background_rates_df = fit_triggering_model(exposure_df, bins)
    triggered_rates_df = exposure_df.withColumn(
        "triggered_rate", model.triggered_rate()
    ).drop("exposure")
    rates_df = salted_join(triggered_rates_df, background_rates_df, ["cell"])
    all_events_df = rates_df.unionByName(
        indexed_df.filter(~is_scorable), allowMissingColumns=True
    )
    return DeclusteringResult(model, _score_events(all_events_df, seed))


def _score_events(rates_df: DataFrame, seed: int) -> DataFrame:
    probability = col("background_rate") / (
        col("background_rate") + col("triggered_rate")
    )
    return rates_df.select(
        "id",
        from_epoch_ms("time_ms").alias("time"),
        *("mag", "latitude", "longitude", "background_rate", "triggered_rate"),
        probability.alias("background_probability"),
        (_deterministic_uniform(seed) < probability).alias("is_background"),
        "unscored_because",
    )


def _deterministic_uniform(seed: int) -> Column:
    """Return a uniform value in [0, 1) that depends only on the event id and the seed."""
    return shiftrightunsigned(xxhash64("id", lit(seed)), 11) / 2**53
