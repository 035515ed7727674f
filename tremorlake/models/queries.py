"""Model queries over a directory of input tables: train on pre-2020 data, apply to the rest."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tremorlake.catalog.events import read_events
from tremorlake.models import blasts, clusters, forecast, intensity, regions

TRAINING_CUTOFF = date(2020, 1, 1)


def blast_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each holdout event's blast probability and true label."""
    return blasts.score_holdout_events(read_events(spark, data_dir), TRAINING_CUTOFF)


def intensity_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each holdout event's predicted intensity and its reported intensity, if any."""
    return intensity.predict_holdout_intensities(
        read_events(spark, data_dir), TRAINING_CUTOFF
    )


def region_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the region from coordinates for holdout events and events with no region."""
    return regions.impute_regions(read_events(spark, data_dir), TRAINING_CUTOFF)


def epicenter_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster all epicenters into 20 source areas, ignoring the training cutoff."""
    return clusters.epicenter_clusters(read_events(spark, data_dir))


def activity_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each region's forecast and actual event counts for the first quarter of 2020."""
    return forecast.activity_forecast(read_events(spark, data_dir), TRAINING_CUTOFF)
