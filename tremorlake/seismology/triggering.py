"""An epidemic-type (ETAS) model of how earthquakes trigger one another.

The event rate at a given time and location is a stationary per-cell background rate plus the rate
triggered by earlier events:

    rate = background(cell) + sum over earlier events of productivity(magnitude) * g(lag) * f(place)

Productivity, g and f are step functions, as in Marsan and Lengliné, "Extending earthquakes' reach
through cascading", Science 2008. They and the background are fitted by expectation-maximization.
Each iteration is one pass over the events, which are compressed into per-cell blocks once up front.
Background rates stay distributed, and only per-bin sums are collected to the driver. There is no
distance or lag cutoff: the fit determines the weights of the long-range and long-lag bins.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count,
    dayofmonth,
    greatest,
    last_day,
    least,
    lit,
)

from tremorlake.functions.times import DAY_MS, day_of, month_start
from tremorlake.operators.skew import salted_join
from tremorlake.seismology.exposure import (
    EVENTS_PER_SLICE,
    ExposureBins,
    to_exposure_matrix,
)
from tremorlake.workspace import ScratchTables, materialize

# The kinds of sums that the E-step emits.
_BACKGROUND, _TRIGGERED, _LOG_RATE = range(3)
_SUMS_SCHEMA = "kind bigint, key bigint, value double"

_BLOCK_SCHEMA = "cell bigint, events int, width int, bytes int, counts binary"
_EVENTS_PER_BLOCK = 512

# The initial model assumes that triggering decays beyond this distance and lag.
_NEAR_KM, _SOON_DAYS = 15.0, 3.0


@dataclass(frozen=True)
class TriggeringModel:
    """Parameters of the triggering kernel. The model's size depends only on the bins.

    Attributes:
        band_days: The width of each lag bin. An unbounded bin uses the catalog's duration.
        productivity: The mean number of events that one event triggers, by magnitude class.
        lag_shares: The fraction of triggered events in each lag bin.
        grid_shares: The fraction of triggered events on each grid, finest first.
        log_likelihoods: The log-likelihood before each iteration of the fit.
    """

    bins: ExposureBins
    band_days: np.ndarray
    productivity: np.ndarray
    lag_shares: np.ndarray
    grid_shares: np.ndarray
    log_likelihoods: tuple[float, ...] = ()

    def kernel(self) -> np.ndarray:
        """Return the rate that one earlier event contributes in each exposure bin."""
        per_km2 = self.grid_shares / self.bins.areas_km2
        per_day = self.lag_shares / self.band_days
        return np.einsum("g,b,c->gbc", per_km2, per_day, self.productivity).ravel()

    def triggered_rate(self) -> Column:
        """Compute the total rate triggered by earlier events from the `exposure` column."""
        kernel = self.kernel()

        @arrow_udf("double")
        def apply_kernel(exposure: pa.Array) -> pa.Array:
            return pa.array(
                np.einsum("ek,k->e", to_exposure_matrix(exposure, self.bins), kernel)
            )

        return apply_kernel("exposure")

    def attribute(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Run the E-step: attribute events to background and kernel bins in proportion to rate."""
        kernel = self.kernel()
        for batch in batches:
            background_counts = []
            weights = np.zeros_like(kernel)
            log_rate = np.zeros(1)
            for exposure, background in zip(
                _decompress_blocks(batch), batch["background_rate"].to_numpy()
            ):
                exposure = exposure.reshape(len(kernel), -1)
                rate = background + np.einsum("ke,k->e", exposure, kernel)
                background_counts.append((background / rate).sum())
                weights += np.einsum("ke,e->k", exposure, 1 / rate)
                log_rate += np.log(rate).sum()
            yield _build_sums_batch(
                _BACKGROUND, batch["cell"].to_numpy(), np.array(background_counts)
            )
            yield _build_sums_batch(
                _TRIGGERED, np.arange(len(kernel)), kernel * weights
            )
            yield _build_sums_batch(_LOG_RATE, np.arange(1), log_rate)


@dataclass(frozen=True)
class _ObservationStats:
    """Catalog size and coverage statistics, used to normalize the fitted rates.

    Attributes:
        cell_days: The cell area on the finest grid times the days that the catalog covers.
        parents: The effective number of parent events observed per lag bin and magnitude class.
    """

    events: int
    cell_days: float
    band_days: np.ndarray
    parents: np.ndarray


def fit_triggering_model(
    events: DataFrame, bins: ExposureBins, tolerance: float = 1e-4, max_steps: int = 200
) -> tuple[TriggeringModel, DataFrame]:
    """Fit the model to the materialized output of `with_exposure`.

    Returns the model and the `background_rate` of each non-empty `cell`, per day and square
    kilometer. The fit converges when an iteration improves the log-likelihood by less than
    `tolerance` per event, and raises `RuntimeError` if that takes more than `max_steps`.
    """
    stats = _compute_observation_stats(events, bins)
    model = TriggeringModel(
        bins,
        stats.band_days,
        productivity=0.1 * 4.0 ** np.arange(bins.shape[2]),
        lag_shares=_normalize(
            1 / (1 + (np.array(bins.lags_days[:-1]) / _SOON_DAYS) ** 2)
        ),
        grid_shares=_normalize(_NEAR_KM / (_NEAR_KM + np.sqrt(bins.areas_km2))),
    )
    spark = events.sparkSession
    with ScratchTables(spark) as static_tables, ScratchTables(spark) as checkpoints:
        blocks = static_tables.write(_packed(events, bins, stats.events))
        cell_counts = static_tables.write(
            blocks.groupBy("cell").agg(F.sum("events").alias("size"))
        )
        background = _compute_background_rates(
            cell_counts.select("cell", col("size") / 2), stats
        )
        for _ in range(max_steps):
            improvements = np.diff(model.log_likelihoods)
            if not stats.events or (improvements < tolerance * stats.events).any():
                return model, materialize(background)
            blocks_with_rates = salted_join(
                blocks, background, ["cell"], sizes=cell_counts
            )
            partial_sums = blocks_with_rates.mapInArrow(model.attribute, _SUMS_SCHEMA)
            sums = checkpoints.write(
                partial_sums.groupBy("kind", "key").agg(F.sum("value").alias("value"))
            )
            checkpoints.clear(keep_last=1)
            is_background = col("kind") == _BACKGROUND
            model = _update_model(model, sums.filter(~is_background).toArrow(), stats)
            background = _compute_background_rates(
                sums.filter(is_background).drop("kind"), stats
            )
    raise RuntimeError(f"The triggering model did not converge in {max_steps} steps")


def _compute_observation_stats(
    events: DataFrame, bins: ExposureBins
) -> _ObservationStats:
    # Count only months with events, so an outlier timestamp does not dilute the background rate.
    num_events, days, end_ms = (
        events.groupBy(month_start(day_of("time_ms")).alias("month"))
        .agg(count("*").alias("events"), F.max("time_ms").alias("end_ms"))
        .agg(F.sum("events"), F.sum(dayofmonth(last_day("month"))), F.max("end_ms"))
        .first()
    )
    days = days or 1
    band_days = np.nan_to_num(np.diff(bins.lags_days), posinf=days)
    # Correct for right-censoring: count only the fraction of each lag bin before the catalog ends.
    days_left = (lit(end_ms) - col("time_ms")) / DAY_MS
    coverage_sums = (
        F.sum(greatest(lit(0), least(lit(1), (days_left - start) / width)))
        for start, width in zip(bins.lags_days, band_days.tolist())
    )
    parents = np.zeros(bins.shape[1:])
    coverage_by_class = events.groupBy(bins.magnitude_class()).agg(*coverage_sums)
    for magnitude_class, *coverage_by_lag in coverage_by_class.collect():
        parents[:, magnitude_class] = coverage_by_lag
    return _ObservationStats(
        num_events or 0, days * bins.cells_km[0] ** 2, band_days, parents
    )


def _packed(events: DataFrame, bins: ExposureBins, num_events: int) -> DataFrame:
    """Compress exposures into blocks, each holding a bounded number of events from one `cell`."""
    parallelism = events.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(math.ceil(num_events / EVENTS_PER_SLICE), parallelism)
    return (
        events.select("cell", "event_no", "exposure")
        .repartitionByRange(num_partitions, "cell", "event_no")
        .drop("event_no")
        .sortWithinPartitions("cell")
        .mapInArrow(partial(_compress_blocks, bins), _BLOCK_SCHEMA)
    )


def _compress_blocks(
    bins: ExposureBins, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Compress each block's counts in bin-major order, using the narrowest unsigned integer type."""
    for batch in batches:
        cells = batch["cell"].to_numpy()
        exposure = to_exposure_matrix(batch["exposure"], bins)
        index_in_cell = np.arange(len(cells)) - np.searchsorted(cells, cells)
        starts = np.flatnonzero(index_in_cell % _EVENTS_PER_BLOCK == 0)
        blocks = np.split(exposure, starts)[1:]
        blocks = [block.astype(np.min_scalar_type(block.max())) for block in blocks]
        compressed = [
            pa.compress(block.T.tobytes(), "lz4_raw", asbytes=True) for block in blocks
        ]
        yield pa.record_batch(
            {
                "cell": cells[starts],
                "events": pa.array(map(len, blocks), pa.int32()),
                "width": pa.array((block.itemsize for block in blocks), pa.int32()),
                "bytes": pa.array((block.nbytes for block in blocks), pa.int32()),
                "counts": pa.array(compressed, pa.binary()),
            }
        )


def _decompress_blocks(blocks: pa.RecordBatch) -> Iterator[np.ndarray]:
    widths = blocks["width"].to_pylist()
    sizes = blocks["bytes"].to_pylist()
    for compressed, width, size in zip(blocks["counts"], widths, sizes):
        decompressed = pa.decompress(compressed.as_buffer(), size, "lz4_raw")
        yield np.frombuffer(decompressed, f"u{width}").astype(float)


def _compute_background_rates(
    events_by_cell: DataFrame, stats: _ObservationStats
) -> DataFrame:
    rate = (col("events") / stats.cell_days).alias("background_rate")
    return events_by_cell.toDF("cell", "events").select("cell", rate)


def _update_model(
    model: TriggeringModel, sums: pa.Table, stats: _ObservationStats
) -> TriggeringModel:
    """Run the M-step: re-estimate the parameters from the expected counts under `model`."""
    kinds, _, values = (column.to_numpy() for column in sums.sort_by("key").columns)
    triggered = values[kinds == _TRIGGERED].reshape(model.bins.shape)

    # The initial model treats half the events as background. Later ones expect the observed total.
    offspring_by_lag = stats.parents @ model.productivity
    initial_estimate = stats.events / 2 + model.lag_shares @ offspring_by_lag
    expected_events = stats.events if model.log_likelihoods else initial_estimate
    log_likelihood = values[kinds == _LOG_RATE].sum() - expected_events
    lag_shares = _normalize(_safe_divide(triggered.sum(axis=(0, 2)), offspring_by_lag))
    return replace(
        model,
        productivity=_safe_divide(
            triggered.sum(axis=(0, 1)), lag_shares @ stats.parents
        ),
        lag_shares=lag_shares,
        grid_shares=_normalize(triggered.sum(axis=(1, 2))),
        log_likelihoods=(*model.log_likelihoods, log_likelihood),
    )


def _build_sums_batch(
    kind: int, keys: np.ndarray, values: np.ndarray
) -> pa.RecordBatch:
    return pa.record_batch(
        {"kind": np.full(len(keys), kind), "key": keys, "value": values}
    )


def _safe_divide(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return np.divide(
        numerator, denominator, out=np.zeros_like(numerator), where=denominator > 0
    )


def _normalize(values: np.ndarray) -> np.ndarray:
    return _safe_divide(values, values.sum())
