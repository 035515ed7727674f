"""Near-duplicate detection using SimHash fingerprints and pigeonhole blocking.

See Manku, Jain and Das Sarma, "Detecting near-duplicates for web crawling", WWW 2007. If two
fingerprints within Hamming distance d are split into d + 4 blocks, at least four blocks match. Each
combination of four blocks is therefore used as a join key, wide enough to make collisions between
unrelated documents rare. Hot keys are split recursively on their remaining bits before joining.
"""

from functools import partial, reduce
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    coalesce,
    col,
    count,
    explode,
    lit,
    map_from_arrays,
    struct,
)

from tremorlake.functions import ColumnOrName
from tremorlake.llm.documents import DOC_KEY_COLUMNS, select_with_doc_key, join_findings
from tremorlake.llm.texts import map_texts
from tremorlake.operators.components import connected_components
from tremorlake.operators.skew import salted_join
from tremorlake.workspace import ScratchTables, materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
BUCKET_SIZE = 64

_HASH_SEED = 42
_SHINGLES_PER_STEP = 1 << 15
_INITIAL_SHARED_BLOCKS = 4


def fingerprint(text: ColumnOrName, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the SimHash of a text's word shingles as a signed 64-bit integer.

    The text is split on ASCII whitespace and A-Z is lowercased. A bit is set if it is set in the
    XXH64 hash of more than half the shingles, counting duplicates. A text shorter than a shingle is
    treated as a single shingle. Null texts and texts without words have a fingerprint of zero.
    """
    return map_texts(text, partial(_simhash, width=shingle_words), pa.int64())


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return the document key, `fingerprint`, `component_id` and `is_first` for each row of `docs`.

    Documents are connected if their fingerprints differ in at most `max_distance` bits, and
    `component_id` is the smallest id in the connected component. Texts without words get no special
    handling. Null ids sort last, so `component_id` is null only if every id in the group is null.
    `is_first` flags the group's representative document, including exact duplicates of its row.
    """
    fingerprints = materialize(
        select_with_doc_key(
            docs, fingerprint("text", shingle_words).alias("fingerprint")
        )
    )
    sort_key = struct(col("doc_id").isNull().alias("unnamed"), *DOC_KEY_COLUMNS)
    with ScratchTables(docs.sparkSession) as scratch:
        distinct_fingerprints = scratch.write(
            fingerprints.groupBy("fingerprint").agg(
                F.min(sort_key).alias("first"), count("*").alias("size")
            )
        )
        edges = find_near_duplicate_pairs(
            distinct_fingerprints.select("fingerprint"), scratch, max_distance
        )
        component_members = distinct_fingerprints.join(
            connected_components(edges).toDF("fingerprint", "component"), "fingerprint"
        )
        representatives = component_members.groupBy("component").agg(
            F.min("first").alias("leader")
        )
        assignments = salted_join(
            component_members, representatives, ["component"]
        ).select("fingerprint", "leader")
        groups = materialize(
            distinct_fingerprints.join(assignments, "fingerprint", "left")
            .filter(col("leader").isNotNull() | (col("size") > 1))
            .select("fingerprint", "size", coalesce("leader", "first").alias("leader"))
        )
    representative = coalesce("leader", sort_key)
    return salted_join(
        fingerprints, groups, ["fingerprint"], "left", sizes=groups
    ).select(
        *DOC_KEY_COLUMNS,
        "fingerprint",
        representative["doc_id"].alias("component_id"),
        (representative == sort_key).alias("is_first"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the row with the smallest id in each group from `near_duplicate_groups`.

    If that row has exact duplicates, only one copy is kept.
    """
    groups = near_duplicate_groups(docs, shingle_words, max_distance)
    doc_counts = groups.groupBy(*DOC_KEY_COLUMNS, "is_first").count()
    duplicates = materialize(doc_counts.filter(~col("is_first") | (col("count") > 1)))
    deduplicated = join_findings(docs, duplicates, "left_anti")
    duplicated_representatives = duplicates.filter("is_first")
    if not duplicated_representatives.isEmpty():
        deduplicated = deduplicated.union(
            join_findings(docs, duplicated_representatives, "left_semi").dropDuplicates(
                ["identity"]
            )
        )
    return deduplicated.select("row.*")


def find_near_duplicate_pairs(
    fingerprints: DataFrame,
    scratch: ScratchTables,
    max_distance: int,
    bucket_size: int = BUCKET_SIZE,
) -> DataFrame:
    """Find pairs of distinct fingerprints within `max_distance` bits. Pairs may be duplicated.

    Fingerprints are bucketed by the bits selected by `mask`. Only buckets with at most
    `bucket_size` members are compared pairwise. Larger buckets are split until they fit, or until
    so few bits are unmasked that all members must be within `max_distance`. In that case, each
    member is paired only with the smallest, which yields the same connected components.
    """
    if not 0 <= max_distance <= 8:
        raise ValueError("Blocks can serve distances of 0 to 8 bits")
    pair_dfs = []
    masks = [0]
    shared_blocks = _INITIAL_SHARED_BLOCKS
    oversized_buckets = fingerprints.withColumn("mask", lit(0).cast("long"))
    bucket_window = Window.partitionBy("mask", "key")
    while masks:
        members = scratch.write(
            _split_buckets(oversized_buckets, masks, max_distance, shared_blocks)
            .withColumn("size", count("*").over(bucket_window))
            .withColumn("first", F.min("fingerprint").over(bucket_window))
            .filter(col("size") > 1)
        )
        all_within_distance = 64 - bit_count("mask") <= max_distance
        pair_dfs.append(
            members.filter(all_within_distance).select("first", "fingerprint")
        )
        small_buckets = members.filter(
            ~all_within_distance & (col("size") <= bucket_size)
        )
        pair_dfs.append(_verify_candidate_pairs(small_buckets, max_distance))

        oversized_buckets = members.filter(
            ~all_within_distance & (col("size") > bucket_size)
        )
        masks = [
            row.mask for row in oversized_buckets.select("mask").distinct().collect()
        ]
        shared_blocks = 1
    return reduce(DataFrame.union, pair_dfs).toDF("a", "b").filter(col("a") != col("b"))


def _split_buckets(
    members: DataFrame, masks: list[int], max_distance: int, shared_blocks: int
) -> DataFrame:
    """Assign each fingerprint to one sub-bucket per refinement of its current mask."""
    finer_masks_by_parent = {
        mask: _finer_masks(mask, max_distance, shared_blocks) for mask in masks
    }
    lookup = map_from_arrays(
        lit(list(finer_masks_by_parent)), lit(list(finer_masks_by_parent.values()))
    )
    finer_masks = lookup.cast("map<long, array<long>>")[col("mask")]
    return (
        members.select("fingerprint", explode(finer_masks).alias("mask"))
        .withColumn("key", col("fingerprint").bitwiseAND(col("mask")))
        .repartition("mask", "key")
        .distinct()
    )


def _finer_masks(mask: int, max_distance: int, shared_blocks: int) -> list[int]:
    """Return wider masks such that near-duplicates matching on `mask` match on at least one."""
    unmasked_bits = [
        -(1 << bit) if bit == 63 else 1 << bit
        for bit in range(64)
        if not mask >> bit & 1
    ]
    num_blocks = max_distance + shared_blocks
    blocks = [sum(unmasked_bits[i::num_blocks]) for i in range(num_blocks)]
    return [
        mask + sum(selected_blocks)
        for selected_blocks in combinations(blocks, shared_blocks)
    ]


def _verify_candidate_pairs(members: DataFrame, max_distance: int) -> DataFrame:
    left = members.select("mask", "key", col("fingerprint").alias("a"))
    right = members.select("mask", "key", col("fingerprint").alias("b"))
    within_distance = bit_count(col("a").bitwiseXOR(col("b"))) <= max_distance
    candidates = left.join(right, ["mask", "key"]).filter(col("a") < col("b"))
    return candidates.filter(within_distance).select("a", "b")


def _simhash(text: bytes, width: int) -> int:
    words = text.lower().split()
    width = min(width, len(words))
    num_shingles = len(words) - width + 1 if words else 0
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, num_shingles, _SHINGLES_PER_STEP):
        shifted_words = (
            words[offset : offset + _SHINGLES_PER_STEP]
            for offset in range(start, start + width)
        )
        shingles = map(b" ".join, zip(*shifted_words))
        digests = b"".join(map(xxhash.xxh64_digest, shingles, repeat(_HASH_SEED)))
        bits = np.unpackbits(np.frombuffer(digests, np.uint8)).reshape(-1, 64)
        bit_counts += bits.sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > num_shingles).tobytes(), signed=True
    )
