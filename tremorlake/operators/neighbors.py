"""Exact answers about each point's partners in space and time, without listing dense pairs.

Probes and partners meet in boxes through an equi-join. Where a box has few of either, they are
compared directly, at a bounded cost per point. A box that is crowded on both sides is cut into
smaller ones, and each probe is compared with their bounds: a box wholly in reach counts at once by
its totals, one wholly out of reach is dropped, and only one on the border is looked into further.
No partner is skipped, and none is counted twice.
"""

from dataclasses import replace
from functools import reduce
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asin,
    ceil,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    greatest,
    least,
    lit,
    min_by,
    pmod,
    posexplode,
    sequence,
    sqrt,
    struct,
    when,
    xxhash64,
)

from tremorlake.functions.geo import AXES, EARTH_RADIUS_KM
from tremorlake.operators import boxes
from tremorlake.operators.boxes import POINT, PartnerRange, squared_length
from tremorlake.operators.skew import estimate_key_sizes, salted_join
from tremorlake.workspace import materialize

# A box is crowded if it has more than this of both probes and partners. Counting a pair is far
# cheaper than ranking it, so cutting pays later.
COUNTING_LIMIT = 4096
RANKING_LIMIT = 256

PAIRS_PER_TASK = 4_000_000

# Cutting takes a few jobs. That is not worth it for the work of this many barely crowded boxes.
_SPLIT_THRESHOLD = 256

# Each look back for the latest partner goes this many times as far as the one before.
_LOOKBACK_GROWTH_FACTOR = 16


def count_partners(
    probes: DataFrame,
    partners: DataFrame,
    reach: PartnerRange,
    limit: int = COUNTING_LIMIT,
) -> DataFrame:
    """For each probe that has any: its `partners` in each band, and their `top_grade`."""
    band, size = col("band"), col("size")
    counts = (F.sum(when(band == number, size).otherwise(0)) for number in reach.bands)
    visits = boxes.explode_to_boxes_in_range(probes, reach)
    groups = _partner_groups(visits, _with_box(partners, reach), reach, limit)
    return groups.groupBy("id").agg(
        array(*counts).alias("partners"), F.max("top_grade").alias("top_grade")
    )


def nearest_partners(
    probes: DataFrame,
    partners: DataFrame,
    reach: PartnerRange,
    limit: int = RANKING_LIMIT,
) -> DataFrame:
    """For each probe that has any: its number of `partners`, and the one nearest in time.

    That one is given by `partner_id`, `offset_ms` and `distance_km`. Ties go to the first id.
    """
    members = boxes.explode_to_boxes_in_range(partners, reach, as_partners=True)
    nearest = F.min("nearest")
    angle = 2 * asin(sqrt(nearest["squared_chord"]) / 2)
    return (
        _partner_groups(_with_box(probes, reach), members, reach, limit)
        .groupBy("id")
        .agg(
            nearest["id"].alias("partner_id"),
            nearest["offset_ms"].alias("offset_ms"),
            (EARTH_RADIUS_KM * angle).alias("distance_km"),
            F.sum("size").alias("partners"),
        )
    )


def latest_partners(
    probes: DataFrame,
    partners: DataFrame,
    reach: PartnerRange,
    limit: int = RANKING_LIMIT,
) -> DataFrame:
    """Every probe with `partner_id`, its latest partner or null. `reach` must lie in the past.

    In a dense sequence a probe has very many partners, but finds its latest a moment back. So the
    search starts with a short look back, and only the probes that find nothing look further.
    """
    answers, waiting = [], probes
    for until, since in pairwise(
        [reach.edges_ms[-1], *_lookback_offsets(partners, reach, limit)]
    ):
        found = nearest_partners(
            waiting, partners, replace(reach, edges_ms=(since, until)), limit
        )
        outcome = materialize(
            waiting.join(found.select("id", "partner_id"), "id", "left")
        )
        answers.append(outcome.filter(col("partner_id").isNotNull()))
        waiting = outcome.filter(col("partner_id").isNull()).drop("partner_id")
    return reduce(DataFrame.union, answers).unionByName(
        waiting, allowMissingColumns=True
    )


def _lookback_offsets(
    partners: DataFrame, reach: PartnerRange, limit: int
) -> list[int]:
    """The offsets that successive looks go back to. The first is too short to crowd any box."""
    first = reach.edges_ms[0]
    last = reach.edges_ms[-1]
    offsets = [first]
    while (span := (last - offsets[-1]) // _LOOKBACK_GROWTH_FACTOR) > 0:
        offsets.append(last - span)
    own_boxes = (
        boxes.initial_box(replace(reach, edges_ms=(offset, last))) for offset in offsets
    )
    (crowded_looks,) = (
        partners.select("time_ms", posexplode(array(*own_boxes)).alias("look", "box"))
        .groupBy("look", "box")
        .agg(count_distinct("time_ms").alias("instants"))
        .agg(F.max(when(col("instants") > limit, col("look") + 1)))
        .first()
    )
    return list(reversed(offsets[: (crowded_looks or 0) + 1]))


def _with_box(points: DataFrame, reach: PartnerRange) -> DataFrame:
    return points.withColumn("box", boxes.initial_box(reach))


def _partner_groups(
    visits: DataFrame, members: DataFrame, reach: PartnerRange, limit: int
) -> DataFrame:
    """Each probe's partners in disjoint groups. `visits` and `members` are points in boxes."""
    visits = visits.withColumn("side", lit(boxes.TIME))
    groups = []
    while True:
        busy = materialize(_find_skewed_boxes(visits, members, limit))
        crowded_pairs = F.sum(when(col("crowded"), col("pairs")))
        busy_boxes, avoidable = busy.agg(count("*"), crowded_pairs).first()
        cutting = (avoidable or 0) > _SPLIT_THRESHOLD * limit**2
        busy = busy.withColumn("crowded", col("crowded") & cutting)
        uncrowded = (
            _shared_out(visits, members, busy) if busy_boxes else (visits, members)
        )
        groups.append(_compare_pairwise(*uncrowded, reach))
        if not cutting:
            return reduce(DataFrame.union, groups)

        cuts = materialize(
            _plan_box_splits(visits, members, busy.filter("crowded").select("box"))
        )
        members = materialize(boxes.cut(members, cuts))
        met = _compare_with_bounds(
            visits, materialize(_summarize_boxes(members)), reach
        )
        groups.append(
            _fully_covered_box_groups(met.filter(col("side").isNull()), reach)
        )
        visits = materialize(
            met.filter(col("side").isNotNull()).select(*POINT, "box", "side")
        )


def _find_skewed_boxes(visits: DataFrame, members: DataFrame, limit: int) -> DataFrame:
    """The boxes that are `crowded`, or else have `pairs` for several tasks."""
    return (
        estimate_key_sizes(visits, ["box"], limit)
        .toDF("box", "visits")
        .join(
            estimate_key_sizes(members, ["box"], limit).toDF("box", "members"),
            "box",
            "full",
        )
        .fillna(1, ["visits", "members"])
        .withColumn("crowded", least("visits", "members") > limit)
        .withColumn("pairs", col("visits") * col("members"))
        .filter(col("crowded") | (col("pairs") > PAIRS_PER_TASK))
    )


def _plan_box_splits(
    visits: DataFrame, members: DataFrame, crowded: DataFrame
) -> DataFrame:
    """Each crowded box with its bounds, once for every side that a probe needs it cut along."""
    sides = visits.select("box", "side").distinct().join(crowded, "box")
    in_crowded = salted_join(members, crowded, ["box"])
    return in_crowded.groupBy("box").agg(*boxes.bounds()).join(sides, "box")


def _shared_out(
    visits: DataFrame, members: DataFrame, busy: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Leave crowded boxes out. Salt other busy ones: deal the larger side, repeat the smaller."""
    tasks = coalesce(ceil(col("pairs") / PAIRS_PER_TASK), lit(1))
    own_salt = array(pmod(xxhash64("id"), tasks))
    all_salts = sequence(lit(0), tasks - 1)

    def salted(points: DataFrame, is_larger: Column) -> DataFrame:
        return (
            salted_join(points, busy, ["box"], "left")
            .filter(~col("crowded").eqNullSafe(True))
            .withColumn("salt", explode(when(is_larger, own_salt).otherwise(all_salts)))
            .select(*POINT, xxhash64("box", "salt").alias("box"))
        )

    more_visits = col("visits") > col("members")
    return salted(visits, more_visits), salted(members, ~more_visits)


def _compare_pairwise(
    visits: DataFrame, members: DataFrame, reach: PartnerRange
) -> DataFrame:
    """Each partner that shares a box with a probe, as a group of one."""
    other = {name: col(f"other_{name}") for name in POINT}
    others = members.select(
        "box", *(col(name).alias(f"other_{name}") for name in POINT)
    )
    offset = other["time_ms"] - col("time_ms")
    suits, _ = reach.admits(col("grade"), other["grade"], other["grade"])
    return (
        visits.join(others, "box")
        .filter((offset >= reach.edges_ms[0]) & (offset < reach.edges_ms[-1]))
        .filter(reach.covers(_squared_chord_to(other)) & suits)
        .select(*_group(reach, lit(1).cast("bigint"), other["grade"], other))
    )


def _summarize_boxes(members: DataFrame) -> DataFrame:
    """Each box's size, its bounds, and its earliest and latest point."""
    point = struct("id", "time_ms", *AXES)
    return members.groupBy("parent", "side", "box").agg(
        count("*").alias("size"),
        *boxes.bounds(),
        min_by(point, struct("time_ms", "id")).alias("earliest"),
        min_by(point, struct(-col("time_ms"), "id")).alias("latest"),
    )


def _compare_with_bounds(
    visits: DataFrame, totals: DataFrame, reach: PartnerRange
) -> DataFrame:
    """Each probe with those smaller boxes that it may reach.

    `side` names a side along which the box is only partly in reach; null if it is wholly in reach.
    """
    gaps = [(col(f"low_{a}") - col(a), col(a) - col(f"high_{a}")) for a in AXES]
    partly_near = reach.covers(
        squared_length(*(greatest(*gap, lit(0.0)) for gap in gaps))
    )
    wholly_near = reach.covers(squared_length(*(least(*gap) for gap in gaps)))
    some_grades, all_grades = reach.admits(
        col("grade"), col("low_grade"), col("high_grade")
    )
    first_band = reach.band_of(col("low_time_ms") - col("time_ms"))
    last_band = reach.band_of(col("high_time_ms") - col("time_ms"))
    in_time = (last_band >= reach.bands.start) & (first_band < reach.bands.stop)
    side = (
        when(first_band != last_band, boxes.TIME)
        .when(~wholly_near, boxes.SPACE)
        .when(~all_grades, boxes.GRADE)
    )
    return (
        salted_join(
            visits.withColumnRenamed("box", "parent"), totals, ["parent", "side"]
        )
        .filter(in_time & partly_near & some_grades)
        .withColumn("side", side)
    )


def _fully_covered_box_groups(met: DataFrame, reach: PartnerRange) -> DataFrame:
    """A box wholly in reach lies in one band, so its nearest point is at one of its ends."""
    is_later = col("low_time_ms") >= col("time_ms")
    nearest = when(is_later, col("earliest")).otherwise(col("latest"))
    return met.select(*_group(reach, col("size"), col("high_grade"), nearest))


def _group(
    reach: PartnerRange,
    size: Column,
    top_grade: Column,
    nearest: Column | dict[str, Column],
) -> list[Column]:
    """A group's columns. `nearest` sorts a probe's groups by nearness in time, then by id."""
    offset = nearest["time_ms"] - col("time_ms")
    ranked = struct(
        F.abs(offset).alias("gap_ms"),
        nearest["id"].alias("id"),
        offset.alias("offset_ms"),
        _squared_chord_to(nearest).alias("squared_chord"),
    )
    return [
        col("id"),
        reach.band_of(offset).alias("band"),
        size.alias("size"),
        top_grade.alias("top_grade"),
        ranked.alias("nearest"),
    ]


def _squared_chord_to(point: Column | dict[str, Column]) -> Column:
    return squared_length(*(point[axis] - col(axis) for axis in AXES))
