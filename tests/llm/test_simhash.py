import re
from collections import Counter
from itertools import combinations
from random import Random

import pytest
import xxhash

from tests.llm.corpora import (
    collect_row_counts,
    documents,
    make_edge_case_rows,
    generate_prose,
    stored_rows,
)
from tests.test_graphs import reference_components
from tremorlake.llm import queries
from tremorlake.llm.simhash import (
    find_near_duplicate_pairs,
    drop_near_duplicates,
    near_duplicate_groups,
)
from tremorlake.workspace import ScratchTables


def reference_fingerprint(text) -> int:
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    shingles = (
        [words[i : i + 3] for i in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = [
        f"{xxhash.xxh64_intdigest(' '.join(s).encode(), 42):064b}" for s in shingles
    ]
    return int(
        "0"
        + "".join(str(int(2 * bits.count("1") > len(bits))) for bits in zip(*hashes)),
        2,
    )


def find_similar_pairs(fingerprints, max_distance):
    pairs = combinations(set(fingerprints), 2)
    return [(a, b) for a, b in pairs if ((a ^ b) % 2**64).bit_count() <= max_distance]


def reference_clusters(rows) -> Counter:
    fingerprints = [(doc_id, reference_fingerprint(text)) for doc_id, text, *_ in rows]
    components = {
        fp: members
        for members in reference_components(
            find_similar_pairs([fp for _, fp in fingerprints], 2)
        )
        for fp in members
    }

    def get_component_id(fingerprint):
        doc_ids = (
            doc_id
            for doc_id, other in fingerprints
            if other in components.get(fingerprint, [fingerprint])
            and doc_id is not None
        )
        return min(doc_ids, default=None)

    return Counter((doc_id, fp, get_component_id(fp)) for doc_id, fp in fingerprints)


def make_near_duplicates():
    original = generate_prose(1, 1500)
    return [(50 - n, f"{original} Tail{n} " + "more " * (n % 7)) for n in range(40)]


def test_groups_match_brute_force_on_near_duplicates_and_edge_cases(spark):
    rows = make_near_duplicates() + make_edge_case_rows()
    actual = near_duplicate_groups(documents(spark, rows)).collect()
    actual_unsigned = Counter(
        (row.doc_id, row.fingerprint % 2**64, row.component_id) for row in actual
    )
    assert actual_unsigned == reference_clusters(rows)
    assert len({row.fingerprint for row in actual if row.component_id == 11}) > 3


def test_query_matches_brute_force_on_sample(spark, sample_dir):
    expected = reference_clusters(
        stored_rows(sample_dir, "documents", "doc_id", "text")
    )
    assert collect_row_counts(queries.simhash_groups(spark, sample_dir)) == Counter(
        (doc_id, f"{fingerprint:016x}", component_id)
        for doc_id, fingerprint, component_id in expected
    )


@pytest.mark.parametrize(
    "distance, bucket_size", [(2, 64), (2, 3), (1, 1), (3, 20), (0, 64)]
)
def test_blocking_preserves_connected_components_with_oversized_buckets(
    spark, distance, bucket_size
):
    rng = Random(3)
    fingerprints = {
        center ^ sum(1 << bit for bit in rng.sample(range(width), rng.randint(0, 5)))
        for center, width in [(rng.getrandbits(64), 64), (0, 64), (2**64 - 1, 14)]
        for _ in range(150)
    }
    signed_fingerprints = [value - 2**63 for value in fingerprints]
    fingerprints_df = spark.createDataFrame(
        [(value,) for value in signed_fingerprints], "fingerprint long"
    )
    with ScratchTables(spark) as scratch:
        pairs = set(
            collect_row_counts(
                find_near_duplicate_pairs(
                    fingerprints_df, scratch, distance, bucket_size
                )
            )
        )
    assert all(((a ^ b) % 2**64).bit_count() <= distance for a, b in pairs)
    assert reference_components(pairs) == reference_components(
        find_similar_pairs(signed_fingerprints, distance)
    )


def test_deduplication_keeps_one_row_per_group_and_all_columns(spark):
    docs_df = documents(spark, make_edge_case_rows())
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert Counter(row.doc_id for row in deduplicated_df.collect()) == Counter(
        [900, 903, 904, 905, 906, 907, 909, 909, None]
    )


def test_deduplication_handles_empty_input(spark):
    assert drop_near_duplicates(documents(spark, [])).isEmpty()
