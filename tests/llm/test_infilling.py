import hashlib
import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from tests.comparison import assert_matches_sql, assert_same_rows, collect_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    with_conflicting_columns,
)
from wattloom.llm import jobs
from wattloom.llm.infilling import FimSentinels, fill_in_middle, restore_original_text
from wattloom.llm.skip_list import SkipList
from wattloom.plans.statements import load_statements

UNIT_PATTERNS = {
    "line": r"[^\n]*\n|[^\n]+",
    "word": r"[^ \t-\r]+[ \t-\r]*|[ \t-\r]+",
    "character": r"(?s).",
}
ADDED_COLUMNS = ["units", "form", "prefix_chars", "middle_chars", "output"]


def reference_fim_example(doc_id, text, seed, percent, unit):
    text = text or ""
    digest = hashlib.sha256(
        f"{seed}:{'' if doc_id is None else doc_id}".encode()
    ).hexdigest()
    units = re.findall(UNIT_PATTERNS[unit], text)
    draws = [int(digest[offset : offset + 8], 16) for offset in range(0, 32, 8)]
    if not text or re.search("<[PSM]>", text) or draws[2] % 100 >= percent:
        return len(units), "plain", None, None, text
    low, high = sorted(draw % (len(units) + 1) for draw in draws[:2])
    prefix, middle, suffix = map("".join, (units[:low], units[low:high], units[high:]))
    if draws[3] % 100 < 50:
        return (
            len(units),
            "spm",
            len(prefix),
            len(middle),
            f"<S>{suffix}<P>{prefix}<M>{middle}",
        )
    return (
        len(units),
        "psm",
        len(prefix),
        len(middle),
        f"<P>{prefix}<S>{suffix}<M>{middle}",
    )


def make_edge_case_rows():
    rng = random.Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        "\n",
        "\n\n\na",
        "a\r\nb\r",
        "has <M> inside",
        "<\nP>\n<S\n>\n<",
        "😀\n字 é\n" * 40,
    ]
    texts = (
        texts * 6
        + [random_text(rng, rng.randint(1, 300)) for _ in range(100)]
        + ["é word\n" * 200_000]
    )
    return [
        *enumerate(texts, -5),
        (7, "twice\nthe\nsame"),
        (7, "twice\nthe\nsame"),
        (None, "no\nid\n"),
    ]


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 1 << 40), max_size=600))
def test_skip_list_returns_prefix_sum_for_every_rank(widths):
    skip_list = SkipList(np.array(widths, np.int64))
    assert skip_list.chars_before(np.arange(len(widths) + 1)).tolist() == [
        sum(widths[:n]) for n in range(len(widths) + 1)
    ]


def test_skip_list_levels_get_sparser_and_each_spans_all_units():
    levels = SkipList(np.full(100_000, 3)).lanes
    assert 7 <= len(levels) <= 12 and 24_000 < len(levels[1].units) < 26_000
    assert {(level.units[:-1].sum(), level.chars.sum()) for level in levels} == {
        (100_000, 300_000)
    }


@pytest.mark.parametrize(
    "unit, percent", [("line", 100), ("word", 70), ("character", 100)]
)
def test_examples_match_reference_and_round_trip_to_original_text(spark, unit, percent):
    rows = make_edge_case_rows()
    input_df = with_conflicting_columns(documents(spark, rows)).withColumns(
        dict.fromkeys(ADDED_COLUMNS, lit("theirs"))
    )
    examples_df = fill_in_middle(input_df, seed=3, percent=percent, unit=unit)
    assert examples_df.columns == input_df.columns
    assert_same_rows(
        examples_df.select("doc_id", *ADDED_COLUMNS, restore_original_text()),
        [
            (doc_id, *reference_fim_example(doc_id, text, 3, percent, unit), text or "")
            for doc_id, text in rows
        ],
    )


def test_supports_custom_sentinels(spark):
    sentinels = FimSentinels("<|fim_prefix|>", "<|fim_suffix|>", "<|fim_middle|>")
    docs_df = documents(spark, [(n, "a <P> <|fim_ |>") for n in range(30)])
    examples_df = fill_in_middle(
        docs_df, percent=100, spm_percent=0, unit="character", markers=sentinels
    )
    assert set(
        collect_rows(
            examples_df.select("form", restore_original_text(markers=sentinels))
        )
    ) == {("psm", "a <P> <|fim_ |>")}


@pytest.mark.parametrize(
    "markers", [("", "b", "c"), ("a", "a", "c"), ("<a", "a>", "c"), ("##", "b", "c")]
)
def test_rejects_ambiguous_sentinels(markers):
    with pytest.raises(ValueError):
        FimSentinels(*markers)


def test_job_matches_sql_and_does_not_shuffle(spark, data_root, tmp_path):
    for name, rows in {"odd": make_edge_case_rows(), "empty": []}.items():
        documents(spark, rows).write.parquet(str(tmp_path / name / "documents.parquet"))
    for data_dir in (tmp_path / "odd", tmp_path / "empty", data_root / "sf0.01"):
        examples_df = jobs.infill_examples(spark, str(data_dir))
        assert_matches_sql(
            examples_df, load_statements(jobs.SQL_DIR)["infill_examples"], data_dir
        )
    plan = examples_df._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and plan.count("cuts_of(") == 1
