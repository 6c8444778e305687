import math
import random
import zlib
from datetime import date
from itertools import accumulate

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, day, lit

from tests.builders import table
from tests.comparison import assert_same_rows, collect_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, with_conflicting_columns
from wattloom.llm import jobs
from wattloom.llm.sharding import assign_shards, write_shards


def assert_contiguous_slots(assignments):
    assert all(
        sorted(slots) == list(range(len(slots)))
        for _, slots in assignments.groupby("shard").slot
    )


def test_shards_are_balanced_despite_skewed_source_and_duplicates(spark):
    rng = random.Random(4)
    duplicates = [
        (f"{n} " + "x" * (n % 40), f"s{n % 9}") for n in range(2000) for _ in range(2)
    ]
    rows = [
        (n, text, rng.choice(["en", "de", None]), source)
        for n, (text, source) in enumerate(duplicates)
    ]
    rows += [(n, "the same text", "en", "hot") for n in range(4000, 6500)]
    corpus_df = documents(spark, rows)
    assignments = assign_shards(
        corpus_df, ["lang", "source", "n_chars"], shards=7, keep=["text"]
    ).toPandas()

    sizes = assignments.groupby("shard")["size"].sum()
    assert (
        list(sizes.index) == list(range(7))
        and (abs(sizes / sizes.mean() - 1) < 0.01).all()
    )
    assert_contiguous_slots(assignments)
    shards_per_text = assignments.groupby("text").shard.nunique()
    assert shards_per_text.pop("the same text") > 1 and (shards_per_text == 1).all()
    rerun_df = assign_shards(
        corpus_df.repartition(5), ["lang", "source", "n_chars"], shards=7
    )
    assert_same_rows(rerun_df, assignments.drop(columns="text").itertuples(index=False))


def test_nodes_split_on_widest_dimension_until_leaves_reach_target_size(spark):
    grid = [
        (16 * x + y, f"{x:02}{y:02}", x, date(2024, 1, 1 + y), "all alike")
        for x in range(16)
        for y in range(16)
    ]
    grid_df = table(
        spark, grid, "doc_id long, text string, x int, day date, flat string"
    )
    assignments = assign_shards(
        grid_df, ["flat", "x", "day"], target_bytes=64 * 20, keep=["x", "day"]
    )
    bounds_df = assignments.groupBy("shard").agg(
        F.min("x"), F.max("x"), day(F.min("day")), day(F.max("day"))
    )
    assert_same_rows(
        bounds_df,
        [(0, 0, 7, 1, 8), (1, 0, 7, 9, 16), (2, 8, 15, 1, 8), (3, 8, 15, 9, 16)],
    )


def reference_kd_tree(points, low, high):
    """Map each id to a shard, given (id, size, *coordinates) points. Split on the nearer side of the weighted median."""
    if high - low == 1:
        return {point[0]: low for point in points}
    axis = max(
        range(2, len(points[0])),
        key=lambda dim: max(p[dim] for p in points) - min(p[dim] for p in points),
    )
    points, mid = sorted(points, key=lambda point: point[axis]), (low + high) // 2
    prefix_sums = [0, *accumulate(point[1] for point in points)]
    split = min(
        range(len(prefix_sums))[::-1],
        key=lambda i: abs(
            prefix_sums[i] - prefix_sums[-1] * (mid - low) / (high - low)
        ),
    )
    return reference_kd_tree(points[:split], low, mid) | reference_kd_tree(
        points[split:], mid, high
    )


def test_assignments_match_reference_kd_tree(spark):
    rng = random.Random(2)
    axes = [
        rng.sample([0, 500_000, *rng.sample(range(1, 500_000), 898)], 900)
        for _ in range(3)
    ]
    rows = [
        (n, f"{n} " + "x" * rng.randrange(300), *coords)
        for n, coords in enumerate(zip(*axes))
    ]
    corpus_df = table(
        spark, rows, "doc_id long, text string, x long, y long, z long"
    ).repartition(4)
    assignments = assign_shards(
        corpus_df, ["x", "y", "z"], shards=11, tolerance=0
    ).select("doc_id", "shard")
    assert dict(collect_rows(assignments)) == reference_kd_tree(
        [(n, len(text) + 16, *coords) for n, text, *coords in rows], 0, 11
    )


def test_duplicates_at_median_are_colocated_and_shards_stay_balanced(spark):
    rows = [(n, "same" if 400 <= n < 700 else f"{n:04}") for n in range(1000)]
    assignments = assign_shards(
        documents(spark, rows), ["doc_id"], shards=2, keep=["text"], tolerance=0
    ).toPandas()
    assert (
        assignments.shard.value_counts().tolist() == [500, 500]
        and assignments[assignments.text == "same"].shard.nunique() == 1
    )


def test_distinguishes_string_keys_with_long_common_prefix(spark):
    sources = [f"{prefix}{'-' * 30}{suffix}" for prefix in "az" for suffix in "12"]
    corpus_df = documents(
        spark, [(n, f"{n:03}", None, sources[n % 4]) for n in range(400)]
    )
    assignments = assign_shards(corpus_df, ["source"], shards=4, keep=["source"])
    assert assignments.select("source", "shard").distinct().count() == 4


def test_edge_case_rows(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (4, "one"),
        (None, "no id"),
        (50, "long " * 100_000),
    ]
    extreme_floats = array(*map(lit, [math.nan, math.inf, -1e308, 1e308]))[
        coalesce("doc_id", lit(0)) % 4
    ]
    corpus_df = with_conflicting_columns(documents(spark, rows)).withColumn(
        "oddity", extreme_floats
    )
    assignments = assign_shards(
        corpus_df, ["lang", "oddity", "size", "text"], shards=20, keep=["node"]
    )
    expected = [
        (doc_id, len((text or "").encode()) + 16, "theirs") for doc_id, text in rows
    ]
    assert_same_rows(assignments.select("doc_id", "size", "node"), expected)
    assert_contiguous_slots(assignments := assignments.toPandas())
    assert (
        assignments.shard.between(0, 19).all()
        and assignments[assignments.doc_id == 4].shard.nunique() == 1
    )


def test_empty_input_and_conflicting_arguments(spark):
    assert assign_shards(documents(spark, []), ["lang"], shards=3).count() == 0
    with pytest.raises(ValueError):
        assign_shards(documents(spark, []), ["lang"], shards=3, target_bytes=3)


def test_shards_are_written_in_slot_order(spark, tmp_path):
    corpus_df = documents(spark, [(n, f"text {n}") for n in range(30)])
    write_shards(
        corpus_df,
        assign_shards(corpus_df, ["doc_id"], shards=2),
        str(tmp_path / "shards"),
    )
    for shard in (0, 1):
        shard_df = spark.read.parquet(str(tmp_path / f"shards/shard={shard}"))
        assert collect_rows(shard_df.select("slot")) == [(n,) for n in range(15)]


def test_sharding_job_on_sample_data(spark, data_root):
    texts = dict(
        collect_rows(
            jobs.table(spark, data_root / "sf0.01", "documents").select(
                "doc_id", "text"
            )
        )
    )
    assignments = jobs.document_shards(spark, data_root / "sf0.01").toPandas()
    assert dict(zip(assignments.doc_id, assignments.text_crc32)) == {
        n: zlib.crc32(text.encode()) for n, text in texts.items()
    }
    sizes = assignments.groupby("shard")["size"].sum()
    assert (
        len(sizes) == 40
        and (abs(sizes - sizes.mean()) < assignments["size"].max()).all()
    )
    assert_contiguous_slots(assignments)
