import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col

from tests.builders import table
from tests.comparison import collect_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    with_conflicting_columns,
)
from wattloom.llm.sketches import (
    DEFAULT_CELLS,
    SketchBatch,
    diff_fingerprints,
    compare_versions,
    fingerprint_documents,
    paragraph_digests,
    split_paragraphs,
)


def lines(numbers):
    return "\n".join(f"Paragraph {number}." for number in numbers)


def test_splits_paragraphs_on_newlines_and_long_lines_on_sentence_boundaries():
    assert split_paragraphs(" one. two \r\n\n \nthree") == ["one. two", "three"]
    assert split_paragraphs("a" * 200 + ". Short. " + "b" * 200) == [
        "a" * 200 + ".",
        "Short. " + "b" * 200,
    ]


def test_recovers_diff_of_long_texts_from_fingerprints(spark):
    old = lines(range(5000))
    new = lines([*range(2, 5000), 7777])
    fingerprints_df = fingerprint_documents(
        with_conflicting_columns(documents(spark, [(0, old), (1, new)]))
    )
    before, after = (
        SketchBatch.parse([text])
        for _, text in sorted(
            collect_rows(fingerprints_df.select("doc_id", "fingerprint"))
        )
    )
    is_decoded, _, digests, counts = (before - after).peel()
    expected = {
        **dict.fromkeys(paragraph_digests(lines([0, 1])), 1),
        paragraph_digests(lines([7777]))[0]: -1,
    }
    assert is_decoded.all() and dict(zip(digests.tolist(), counts.tolist())) == expected


def test_computes_jaccard_similarity_from_stored_fingerprints_of_any_size(
    spark, tmp_path
):
    spans = [range(0), range(3), range(2, 40), range(30, 700), range(5000)]
    fingerprints_df = fingerprint_documents(
        documents(spark, enumerate(map(lines, spans)))
    )
    fingerprints_df.drop("text").write.parquet(str(tmp_path / "t"))
    stored = dict(
        collect_rows(
            spark.read.parquet(str(tmp_path / "t")).select("doc_id", "fingerprint")
        )
    ) | {0: None}
    rows = [(a, b, stored[a], stored[b]) for a in stored for b in stored]
    pairs_df = table(spark, rows, "a int, b int, x string, y string")
    for a, b, similarity in collect_rows(
        pairs_df.select("a", "b", diff_fingerprints(col("x"), col("y"))["likeness"])
    ):
        union_size = len({*spans[a], *spans[b]})
        assert similarity == pytest.approx(
            len(set(spans[a]) & set(spans[b])) / union_size if union_size else 1
        )


def test_folded_sketch_matches_sketch_built_with_fewer_cells():
    digests = [range(1, 500), [7]]
    folded = SketchBatch.parse(
        SketchBatch.of(digests, 8 * DEFAULT_CELLS).fingerprints(), DEFAULT_CELLS
    )
    assert (
        folded.fingerprints() == SketchBatch.of(digests, DEFAULT_CELLS).fingerprints()
    )


def test_overloaded_sketch_reports_decode_failure_and_returns_no_entries():
    is_decoded, sketch_indices, _, _ = SketchBatch.of(
        [range(1, 100), [5]], DEFAULT_CELLS
    ).peel()
    assert is_decoded.tolist() == [False, True] and sketch_indices.tolist() == [1]


def test_compare_versions_matches_set_difference_for_any_diff_size(spark):
    rng = random.Random(8)
    texts = [
        *EDGE_CASE_TEXTS,
        "again\n" * 5,
        "again\n" * 2,
        lines(range(3000)),
        lines(range(1000, 5000)),
    ]
    texts += [random_text(rng, 100 * size) for size in range(1, 20)]
    pairs = [
        *zip(texts, texts[1:]),
        *zip(texts, texts),
        *((text, text and text[: len(text) // 2]) for text in texts),
    ]
    versions_df = table(
        spark,
        [(*pair, "theirs") for pair in pairs],
        "old string, new string, changes string",
    )
    result_rows = collect_rows(compare_versions(versions_df, "old", "new"))
    assert (
        len(result_rows) == len(pairs)
        and max(diff["cells"] for _, _, diff in result_rows) > 3000
    )

    for old, new, diff in result_rows:
        before, after = (
            set(np.array(paragraph_digests(text or ""), np.uint64).view(np.int64))
            for text in (old, new)
        )
        assert (diff["removed"], diff["added"]) == (
            sorted(before - after),
            sorted(after - before),
        )
        counts = [Counter(split_paragraphs(text or "")) for text in (old, new)]
        intersection_size = (counts[0] & counts[1]).total()
        union_size = (counts[0] | counts[1]).total()
        assert diff["likeness"] == pytest.approx(
            intersection_size / union_size if union_size else 1
        )
        assert (diff["old_fingerprint"] == diff["new_fingerprint"]) == (before == after)


def test_empty_input_and_invalid_cell_count(spark):
    assert fingerprint_documents(documents(spark, [])).count() == 0
    assert compare_versions(documents(spark, []), "text", "lang").collect() == []
    with pytest.raises(ValueError):
        fingerprint_documents(documents(spark, []), cells=4)
