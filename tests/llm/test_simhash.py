import random
import re
from itertools import combinations

import pytest
from xxhash import xxh64_intdigest

from tests.builders import table
from tests.comparison import assert_same_rows, collect_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    reference_component_ids,
    random_text,
    with_conflicting_columns,
)
from wattloom.llm import jobs, simhash


def reference_fingerprint(text, length=4):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = (
        [words[i : i + length] for i in range(max(1, len(words) - length + 1))]
        if words
        else []
    )
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_groups(fingerprints, distance):
    edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= distance
    ]
    return reference_component_ids(fingerprints, edges)


def to_signed_int64(value):
    return value - (value >> 63 << 64)


@pytest.mark.parametrize(
    "text",
    [*EDGE_CASE_TEXTS, "a b c d e", "ÉCOLE École", "p q r s " * 9000 + "t"],
    ids=lambda text: repr(text)[:12],
)
def test_fingerprint_matches_reference(text):
    assert simhash.fingerprint((text or "").encode(), 4) == to_signed_int64(
        reference_fingerprint(text)
    )


@pytest.mark.parametrize(
    "distance, block_size", [(4, 1024), (4, 3), (0, 1024), (1, 5), (7, 16)]
)
def test_components_match_reference_regardless_of_differing_bit_positions(
    spark, distance, block_size
):
    rng, fingerprints = random.Random(distance), {0, 2**64 - 1}
    for _ in range(150):
        base = rng.getrandbits(64)
        fingerprints |= {
            base,
            base
            ^ sum(
                1 << bit for bit in rng.sample(range(64), distance + rng.randrange(2))
            ),
        }
    fingerprints |= {
        base ^ sum(1 << bit for bit in rng.sample(range(8, 56), 3)) for _ in range(150)
    }
    fingerprints = dict(enumerate(fingerprints))
    nodes_df = table(
        spark,
        [(node, to_signed_int64(value)) for node, value in fingerprints.items()],
        "node long, fingerprint long",
    )
    edges = collect_rows(simhash._find_similarity_edges(nodes_df, distance, block_size))
    assert reference_component_ids(fingerprints, edges) == reference_groups(
        fingerprints, distance
    )


def test_finds_pairs_across_large_buckets_that_match_only_via_wildcard(spark):
    rng, fingerprints = random.Random(5), []
    all_segments_flip_mask = (
        (1 << 63) | (3 << 30) | 3
    )  # One bit in the first segment, two in each of the others
    for base in (rng.getrandbits(43) for _ in range(120)):
        fingerprints += [base, base ^ all_segments_flip_mask]
    fingerprints = dict(enumerate(fingerprints))
    nodes_df = table(
        spark,
        [(node, to_signed_int64(value)) for node, value in fingerprints.items()],
        "node long, fingerprint long",
    )
    groups = reference_component_ids(
        fingerprints, collect_rows(simhash._find_similarity_edges(nodes_df, 5, 8))
    )
    assert (
        groups == reference_groups(fingerprints, 5) and len(set(groups.values())) <= 120
    )


def test_deduplicates_exact_and_near_duplicates_with_edge_case_rows(spark):
    rng = random.Random(2)
    original = random_text(rng, 3000)
    texts = [
        *EDGE_CASE_TEXTS,
        original,
        original.upper(),
        original + " more",
        *(random_text(rng, 60) for _ in range(20)),
    ]
    rows = [
        *enumerate(texts),
        *((100 + n, "the same again and again") for n in range(40)),
        (4, "one"),
    ]
    fingerprints = {doc_id: reference_fingerprint(text) for doc_id, text in rows}
    groups = reference_groups(fingerprints, 4)
    assert groups[1] == groups[2] == 0 and groups[len(EDGE_CASE_TEXTS) + 2] == len(
        EDGE_CASE_TEXTS
    )

    corpus_df = with_conflicting_columns(documents(spark, [*rows, (None, "no id")]))
    assert_same_rows(
        simhash.near_duplicates(corpus_df),
        [(n, to_signed_int64(fingerprints[n]), groups[n]) for n, _ in rows],
    )
    deduped_df = simhash.drop_near_duplicates(corpus_df)
    assert deduped_df.columns == corpus_df.columns
    assert_same_rows(
        deduped_df.select("doc_id", "text"),
        {(n, text) for n, text in rows if groups[n] == n},
    )


def test_empty_input(spark):
    assert simhash.near_duplicates(documents(spark, [])).count() == 0


def test_simhash_job_on_sample_data(spark, data_root):
    texts = collect_rows(
        jobs.table(spark, data_root / "sf0.001", "documents").select("doc_id", "text")
    )
    fingerprints = {doc_id: reference_fingerprint(text) for doc_id, text in texts}
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", group_id)
        for doc_id, group_id in reference_groups(fingerprints, 4).items()
    ]
    assert_same_rows(jobs.simhash_groups(spark, data_root / "sf0.001"), expected)
