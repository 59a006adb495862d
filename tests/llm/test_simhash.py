"""Tests that the SimHash byte index finds exactly the same matches as an all-pairs comparison."""

import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
import xxhash

from plangap.llm.simhash import (
    build_anchors,
    deduplicate_by_group,
    fingerprint,
    group_fingerprints,
    group_by_simhash,
)
from tests.compare import collect_rows
from tests.llm.corpus import (
    generate_edge_case_rows,
    documents,
    generate_text,
    reference_connected_components,
    table,
)


def reference_simhash(text: str | None) -> int:
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    shingles = [
        " ".join(words[n : n + 3])
        for n in range(max(len(words) - 2, 1) if words else 0)
    ]
    hashes = np.array(
        [xxhash.xxh64(shingle.encode(), 42).intdigest() for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def all_pairs_components(
    fingerprints: list[tuple[int, int]], max_distance: int
) -> dict:
    pairs = combinations(fingerprints, 2)
    edges = [
        (a, b)
        for (a, x), (b, y) in pairs
        if ((x ^ y) % 2**64).bit_count() <= max_distance
    ]
    return reference_connected_components(dict(fingerprints), edges)


@pytest.fixture(params=["narrow anchors", "wide anchors"])
def either_anchors(request, monkeypatch):
    """Run a test with the default anchors and with the wide anchors used for billions of documents."""
    if request.param == "wide anchors":
        monkeypatch.setattr("plangap.llm.simhash._SHARDS_OF_THREE_BYTES", 0)


@pytest.mark.parametrize("wide", [False, True])
@pytest.mark.parametrize("min_matches", range(1, 9))
def test_every_minimal_set_of_matching_bytes_contains_an_anchor(min_matches, wide):
    for matching_bytes in combinations(range(8), min_matches):
        assert any(
            set(anchor) <= set(matching_bytes)
            for anchor in build_anchors(min_matches, wide)
        )


@pytest.mark.parametrize(("max_distance", "chunk_rows"), [(3, 512), (3, 8), (7, 64)])
def test_clustered_fingerprints_match_brute_force(
    spark, settings, either_anchors, max_distance, chunk_rows
):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "50"})
    rng, values = random.Random(max_distance), []
    for cluster_size in [150, *[5] * 40]:
        centre = rng.getrandbits(64)
        bit_flips = (
            rng.sample(range(64), rng.randint(0, max_distance + 1))
            for _ in range(cluster_size)
        )
        values += [
            (centre ^ sum(1 << bit for bit in bits)) - 2**63 for bits in bit_flips
        ]
    fingerprints = list(enumerate(rng.sample(values, len(values))))
    fingerprints_df = spark.createDataFrame(
        fingerprints, "doc_id long, fingerprint long"
    )
    actual = collect_rows(
        group_fingerprints(fingerprints_df, max_distance, chunk_rows),
        "doc_id",
        "component_id",
    )
    assert dict(actual) == all_pairs_components(fingerprints, max_distance)


def test_tile_too_large_for_one_pass_preserves_all_edges(spark, either_anchors):
    # All fingerprints share their low 32 bits, and so their tiles. Edges are so sparse that nearly all affect the result.
    rng = random.Random(9)
    fingerprints = [
        (n, sum(1 << bit for bit in rng.sample(range(32, 63), 5))) for n in range(700)
    ]
    fingerprints_df = spark.createDataFrame(
        fingerprints, "doc_id long, fingerprint long"
    )
    actual = dict(
        collect_rows(
            group_fingerprints(fingerprints_df, 3, 1024), "doc_id", "component_id"
        )
    )
    assert actual == all_pairs_components(fingerprints, 3)
    assert 350 < len(set(actual.values())) < 650


def test_edge_case_fingerprints_and_components_match_reference(spark, no_broadcasts):
    rows = generate_edge_case_rows()
    fingerprints = [(doc_id, reference_simhash(text)) for doc_id, text in rows]
    components = all_pairs_components(
        [row for row in fingerprints if row[0] is not None], 3
    )
    actual = group_by_simhash(documents(spark, rows)).collect()
    assert Counter(
        (r.doc_id, r.fingerprint % 2**64, r.component_id) for r in actual
    ) == Counter(
        (doc_id, value, components.get(doc_id)) for doc_id, value in fingerprints
    )


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    rng = random.Random(5)
    text = generate_text(rng, 5000)
    other_text = generate_text(rng, 50)
    rows = [
        (4, text),
        (4, text),
        (7, text.upper()),
        (9, f"{text} more"),
        (None, text),
        (5, other_text),
    ]
    docs = documents(spark, rows)
    deduplicated_df = deduplicate_by_group(docs, group_by_simhash(docs))
    assert deduplicated_df.columns == docs.columns
    assert sorted(collect_rows(deduplicated_df, "doc_id", "text", "fingerprint")) == [
        (4, text, "extra"),
        (5, other_text, "extra"),
    ]


def test_tied_vote_leaves_fingerprint_bit_unset():
    assert fingerprint("a b c d") == fingerprint("a b c") & fingerprint("b c d")


def test_empty_input_returns_no_groups(spark):
    assert group_by_simhash(documents(spark, [])).count() == 0
