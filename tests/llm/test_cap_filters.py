import math
from itertools import product

import numpy as np
import pytest

from tests.builders import table
from tests.comparison import assert_same_rows, collect_rows
from tests.llm.corpus import reference_component_ids, with_conflicting_columns
from wattloom.llm import jobs
from wattloom.llm.cap_filters import ProductCode, near_duplicates, normalize_rows

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<double>, label int"


def make_vectors_at_cosine(rng, vectors, cosine):
    orthogonal = rng.standard_normal(vectors.shape)
    orthogonal = normalize_rows(
        orthogonal - vectors * (orthogonal * vectors).sum(axis=1, keepdims=True)
    )
    return cosine * vectors + math.sqrt(1 - cosine**2) * orthogonal


def brute_force_near_duplicates(vectors, labels):
    adjacency = (normalize_rows(vectors) @ normalize_rows(vectors).T >= 0.98) & (
        labels[:, None] == labels
    )
    component_ids = reference_component_ids(
        range(len(vectors)), np.argwhere(adjacency).tolist()
    )
    return [
        (n, int(adjacency[n].sum()) - 1, component_ids[n], component_ids[n] == n)
        for n in component_ids
    ]


@pytest.mark.parametrize("blocks", [2, 3])
def test_decode_returns_exactly_the_directions_above_threshold(blocks):
    rng = np.random.default_rng(0)
    code = ProductCode.random(50, blocks, 6, rng)
    vectors = normalize_rows(rng.standard_normal((300, 50)))
    directions = np.array(
        [np.concatenate(codewords) for codewords in product(*code.codebooks)]
    )
    assert np.linalg.norm(directions, axis=1) == pytest.approx(1)
    scores = vectors @ code.rotation @ directions.T
    expected = (scores >= code.threshold) | (
        scores == scores.max(axis=1, keepdims=True)
    )
    assert np.array_equal(np.column_stack(code.decode(vectors)), np.argwhere(expected))
    assert 0.5 < (scores >= code.threshold).sum() / len(vectors) < 2


def test_finds_pairs_just_above_threshold_and_none_just_below(spark):
    rng = np.random.default_rng(1)
    base_vectors = normalize_rows(rng.standard_normal((2000, 64)))
    vectors = np.vstack(
        [
            base_vectors,
            make_vectors_at_cosine(rng, base_vectors[:1000], 0.98001),
            make_vectors_at_cosine(rng, base_vectors[1000:], 0.97999),
        ]
    )
    embeddings_df = table(
        spark,
        [(n, vector, 0) for n, vector in enumerate(vectors.tolist())],
        EMBEDDINGS_SCHEMA,
    )
    link_counts = np.array(
        [
            n_links
            for _, n_links in sorted(
                collect_rows(near_duplicates(embeddings_df).select("vec_id", "n_links"))
            )
        ]
    )
    assert (
        link_counts[:1000].mean() > 0.99
        and link_counts.max() == 1
        and not link_counts[1000:2000].any()
    )


@pytest.mark.parametrize("tile_size", [512, 20])
def test_dense_clusters_match_brute_force_with_and_without_tiling(spark, tile_size):
    rng = np.random.default_rng(2)
    centre = normalize_rows(rng.standard_normal((1, 32)))
    chain = [normalize_rows(rng.standard_normal((1, 32)))]
    for _ in range(12):
        chain.append(make_vectors_at_cosine(rng, chain[-1], 0.988))
    cluster = make_vectors_at_cosine(rng, centre.repeat(150, axis=0), 0.997)
    vectors = np.vstack(
        [
            rng.standard_normal((200, 32)),
            cluster,
            centre.repeat(40, axis=0),
            3 * centre,
            *chain,
        ]
    )
    labels = np.where(np.arange(len(vectors)) < 300, np.arange(len(vectors)) % 2, 0)
    embeddings_df = table(
        spark,
        zip(range(len(vectors)), vectors.tolist(), labels.tolist()),
        EMBEDDINGS_SCHEMA,
    )
    assert_same_rows(
        near_duplicates(embeddings_df, tile_size=tile_size),
        brute_force_near_duplicates(vectors, labels),
    )


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
    ]
    rows = [
        (n, vector, 0) for n, vector in enumerate(invalid_vectors + invalid_vectors)
    ]
    rows += [(20, [1.0, 2.0], None), (21, [1.0, 2.0], None), (22, [1.0, 2.0], 1)]
    rows += [(23, [1.0, 2.0, 0.0], 0), (24, [-2.0], 0)]
    expected_singletons = [(n, 0, n, True) for n, _, _ in rows]
    rows += [
        (30, [1e300, 2e300], 0),
        (31, [1e-300, 2e-300], 0),
        (31, [1e-300, 2e-300], 0),
        (None, [1.0, 2.0], 0),
    ]
    rows += [(40, [1.0], 0), (41, [5.0], 0)]
    expected_duplicates = [
        (30, 2, 30, True),
        (31, 2, 30, False),
        (31, 2, 30, False),
        (40, 1, 40, True),
        (41, 1, 40, False),
    ]
    assert_same_rows(
        near_duplicates(
            with_conflicting_columns(table(spark, rows, EMBEDDINGS_SCHEMA))
        ),
        expected_singletons + expected_duplicates,
    )


def test_empty_input_returns_no_rows(spark):
    assert near_duplicates(table(spark, [], EMBEDDINGS_SCHEMA)).count() == 0


def test_sample_embeddings_match_brute_force(spark, data_root):
    rows = sorted(
        collect_rows(
            jobs.table(spark, data_root / "sf0.01", "embeddings").select(
                "vec_id", "embedding", "label"
            )
        )
    )
    _, vectors, labels = map(np.array, zip(*rows))
    assert_same_rows(
        jobs.embedding_groups(spark, data_root / "sf0.01"),
        brute_force_near_duplicates(vectors, labels),
    )
