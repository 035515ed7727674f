"""Backfill a streaming table by replaying historical rows through its job."""

from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import percentile_approx

from tremorlake.streaming.job import StreamJob


def replay(
    job: StreamJob, history_df: DataFrame, arrival_order: Column, num_chunks: int = 2
) -> DataFrame:
    """Replay all rows unchanged, in chunks ordered by `arrival_order`, and return the job's result.

    The job stops after each chunk and restarts from its checkpoint, as it does in scheduled runs.
    `arrival_order` must be numeric and non-null.
    """
    source_dir = f"{job.root}/inbox"
    fractions = [i / num_chunks for i in range(1, num_chunks + 1)]
    quantiles = (
        history_df.agg(percentile_approx(arrival_order, fractions)).first()[0] or []
    )
    for start, end in pairwise([None, *sorted(set(quantiles[:-1])), None]):
        chunk_df = (
            history_df if start is None else history_df.filter(arrival_order > start)
        )
        chunk_df = chunk_df if end is None else chunk_df.filter(arrival_order <= end)
        chunk_df.write.mode("append").parquet(source_dir)
        job.catch_up(source_dir)
    return job.read()
