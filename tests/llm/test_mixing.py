import math
import random
from bisect import bisect_right
from collections import Counter
from itertools import accumulate, cycle

import pytest

from tests.builders import settings
from tests.comparison import assert_same_rows, collect_rows
from tests.llm.corpus import documents, with_conflicting_columns
from wattloom.llm import jobs
from wattloom.llm.mixing import mix_sources, weights_by_name, cyclic_weights


def reference_targets(sizes, weights):
    """Allocate words to sources by weight, redistributing the excess until no source exceeds its cap."""
    capped = {}
    while True:
        uncapped = {
            name: weight for name, weight in weights.items() if name not in capped
        }
        remaining_words = sum(sizes.values()) - sum(capped.values())
        targets = {
            name: remaining_words * weight / sum(uncapped.values())
            for name, weight in uncapped.items()
        }
        if not (
            newly_capped := {
                name: 3 * sizes[name]
                for name in uncapped
                if targets[name] > 3 * sizes[name]
            }
        ):
            return targets | capped
        capped |= newly_capped


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(9)
    counts = {"Z": 8, "a": 300, "b": 40, "empty": 0, "é": 60, "𝒜": 14, None: 50}
    sources = [name for name, count in counts.items() for _ in range(count)]
    generated_rows = [
        (n, "w\t" * rng.randrange(1, 60), None, name) for n, name in enumerate(sources)
    ]
    return [
        *generated_rows,
        (900, None, None, "empty"),
        (901, " \n", None, "a"),
        (902, "long " * 5000, None, "a"),
    ]


@pytest.fixture(scope="module")
def mix(spark, rows):
    return mix_sources(
        with_conflicting_columns(documents(spark, rows)),
        cyclic_weights(5, 2, 1),
        block_words=8,
    )


def test_sampled_word_counts_approximate_capped_targets(rows, mix):
    sampled_pdf = mix.taken().toPandas().fillna({"source": "null"})
    sizes = Counter()
    assert dict(zip(sampled_pdf.doc_id, sampled_pdf["size"])) == {
        n: len((text or "").split()) for n, text, _, _ in rows
    }
    for _, text, _, source in rows:
        sizes[source or "null"] += len((text or "").split())
    targets = reference_targets(
        sizes, dict(zip(["Z", "a", "b", "empty", "é", "𝒜", "null"], [5, 2, 1] * 3))
    )
    assert targets["Z"] == 3 * sizes["Z"]
    for source, group in sampled_pdf.groupby("source"):
        assert set(group.source_size) == {sizes[source]}
        assert group.target.tolist() == pytest.approx([targets[source]] * len(group))
        assert abs(group.taken.sum() - targets[source]) <= 0.5
        epochs = (group.taken / group["size"]).dropna()
        assert (epochs <= 3).all() and (
            epochs.empty or epochs.max() - epochs.min() <= 1
        )


def test_slots_follow_golden_ratio_sequence_with_equal_block_sizes(rows, mix):
    sources = mix.sources.where("target > 0").orderBy("source_number").collect()
    block_counts = [math.ceil(round(row.target) / 8) for row in sources]
    boundaries = [
        running_total / sum(block_counts) for running_total in accumulate(block_counts)
    ]
    source_by_id = {n: source for n, _, _, source in rows}
    words_per_slot = Counter()
    usage_counts = Counter()
    for slot, doc_id, epoch, start, length in collect_rows(mix.spans):
        assert (
            source_by_id[doc_id]
            == sources[
                bisect_right(boundaries, (slot + 1) * (math.sqrt(5) - 1) / 2 % 1)
            ].source
        )
        words_per_slot[slot] += length
        usage_counts.update(
            (doc_id, epoch, position) for position in range(start, start + length)
        )
    assert set(usage_counts.values()) == {1}
    assert len(words_per_slot) == sum(block_counts) and sum(
        slot >= len(words_per_slot) for slot in words_per_slot
    ) <= len(sources)
    assert Counter(words_per_slot.values()).most_common(1)[0][1] >= len(
        words_per_slot
    ) - len(sources)


def test_whole_documents_are_repeated_by_rounded_epoch_count(spark, rows, mix):
    corpus_df = with_conflicting_columns(documents(spark, rows))
    resampled_df = mix.whole_documents(corpus_df)
    assert (
        resampled_df.columns == corpus_df.columns
        and resampled_df.subtract(corpus_df).isEmpty()
    )
    expected_counts = {
        row.doc_id: math.floor(row.taken / row.size + 0.5)
        for row in mix.taken().collect()
        if row.size
    }
    assert Counter(
        doc_id for (doc_id,) in collect_rows(resampled_df.select("doc_id"))
    ) == +Counter(expected_counts)


def test_mix_is_deterministic_and_avoids_python_udfs_and_cross_joins(spark, rows, mix):
    corpus_df = documents(spark, [*rows, rows[0], (None, "no id")], partitions=7)
    rerun_mix = mix_sources(corpus_df, cyclic_weights(5, 2, 1), block_words=8)
    assert_same_rows(rerun_mix.spans, mix.spans)
    plan = (
        rerun_mix.whole_documents(corpus_df)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert not any(
        node in plan
        for node in ("Python", "Pandas", "Arrow", "Cartesian", "NestedLoop")
    )


def test_named_weights_with_budget_exceeding_epoch_caps(spark):
    corpus_df = documents(
        spark, [(0, "a b", None, "x"), (1, "c d e", None, "y"), (2, "f", None, None)]
    )
    source_mix = mix_sources(
        corpus_df, weights_by_name({"x": 1, "y": -1}), budget=10, max_epochs=2
    )
    assert_same_rows(
        source_mix.taken().select("doc_id", "target"), [(0, 4.0), (1, 0.0), (2, 0.0)]
    )
    assert_same_rows(
        source_mix.whole_documents(corpus_df).select("doc_id"), [(0,), (0,)]
    )


def test_sources_smaller_than_block_size_reach_their_targets(spark):
    rows = [(n, "w " * 5000, None, "large") for n in range(100)]
    rows += [(100 + n, "a b c d e", None, f"t{n}") for n in range(6)]
    totals_df = (
        mix_sources(documents(spark, rows), cyclic_weights(5, 2, 1))
        .taken()
        .groupBy("source")
        .sum("taken")
    )
    assert dict(collect_rows(totals_df)) == {
        "large": 500_030 - 90,
        **{f"t{n}": 15 for n in range(6)},
    }


def test_high_cardinality_skewed_sources_with_auto_broadcast_disabled(spark):
    rng = random.Random(4)
    names = [f"site-{n}" for n in range(5000)]
    rows = [
        (n, "w " * int(rng.paretovariate(1)), None, name)
        for n, name in enumerate(names + [""] * 2500)
    ]
    sizes = Counter()
    for _, text, _, source in rows:
        sizes[source] += len(text.split())
    targets = reference_targets(sizes, dict(zip(sorted(sizes), cycle([5, 2, 1]))))

    shuffle_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(spark, shuffle_conf):
        source_mix = mix_sources(documents(spark, rows), cyclic_weights(5, 2, 1))
        sampled_pdf = source_mix.taken().toPandas()
    assert source_mix.sources.select("range").distinct().count() > 1 and len(
        sampled_pdf
    ) == len(rows)
    by_source = sampled_pdf.groupby("source").agg({"target": "first", "taken": "sum"})
    assert by_source.target.to_dict() == pytest.approx(targets)
    assert (by_source.taken - by_source.target).abs().max() <= 0.5 and (
        sampled_pdf.taken <= 3 * sampled_pdf["size"]
    ).all()


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_empty_input_and_empty_texts(spark, texts):
    source_mix = mix_sources(documents(spark, enumerate(texts)), cyclic_weights(1))
    assert_same_rows(
        source_mix.taken(), [(n, 0, 0, 0.0, 0, None) for n in range(len(texts))]
    )


def test_source_mix_job_on_sample_data(spark, data_root):
    by_source = (
        jobs.source_mix(spark, data_root / "sf0.01").toPandas().groupby("source")
    )
    assert (abs(by_source.taken.sum() / by_source.target.first() - 1) < 0.01).all()
