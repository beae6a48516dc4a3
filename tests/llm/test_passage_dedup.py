import os
import random

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pqrmill.llm.passage_dedup import remove_repeated_passages
from pqrmill.llm.suffix_array import compute_lcp_array, build_suffix_array
from tests.llm import brute_force
from tests.llm.texts import (
    collect_by_doc_id,
    documents,
    make_prose,
    with_clashing_columns,
)


@settings(deadline=None)
@given(
    st.lists(st.sampled_from([b"a", b"b", b"\xff", b"ab" * 9, b"a" * 20])),
    st.integers(1, 70),
)
def test_suffix_and_lcp_arrays_are_correct_up_to_depth(parts, depth):
    content = b"".join(parts)
    data = np.frombuffer(content, np.uint8)
    suffixes = build_suffix_array(data, depth)
    prefixes = [content[start : start + depth] for start in suffixes]
    assert sorted(suffixes) == list(range(len(content))) and prefixes == sorted(
        prefixes
    )
    expected_lcp = [
        len(os.path.commonprefix(pair)) for pair in zip([b"", *prefixes], prefixes)
    ]
    assert compute_lcp_array(data, suffixes, depth).tolist() == expected_lcp


def assert_matches_brute_force(spark, texts, min_bytes, **options):
    docs_df = documents(spark, enumerate(texts))
    results = collect_by_doc_id(remove_repeated_passages(docs_df, min_bytes, **options))
    actual = [
        (results[n].kept_bytes, len(results[n].removed_spans))
        for n in range(len(texts))
    ]
    assert actual == brute_force.deduplicate_passages(texts, min_bytes)


@pytest.mark.parametrize(
    ("min_bytes", "anchor_segments"), [(100, 1000), (100, 3), (8, 20), (50, 9)]
)
def test_texts_with_shared_fragments_match_brute_force(
    spark, min_bytes, anchor_segments
):
    rng = random.Random(min_bytes)
    fragments = [make_prose(rng.randint(1, 30), seed) for seed in range(25)]
    fragments += ["a" * 101, "ab" * 400, "\0" * 120, "😀" * 30]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 9))) for _ in range(150)]
    assert_matches_brute_force(spark, texts, min_bytes, anchor_segments=anchor_segments)


def test_deduplicates_within_long_and_periodic_texts(spark):
    passage = make_prose(30, 1)
    periodic = [
        make_prose(20, n) + chr(65 + n) * 101 + make_prose(20, 50 + n)
        for n in range(2, 26)
    ]
    assert_matches_brute_force(
        spark, [passage + make_prose(70_000, 99) * 2 + passage, *periodic], 100
    )


@pytest.mark.parametrize("options", [(1000, 25_000), (1, 75_000)])
def test_small_waves_match_brute_force_and_leave_no_text_on_disk(
    spark, monkeypatch, tmp_path, written_plans, options
):
    passage = make_prose(60, 1)
    texts = [
        make_prose(5, n) + passage[n:] + make_prose(5, 100 + n) for n in range(2, 30)
    ]
    monkeypatch.setattr("pqrmill.storage.shared_folder", lambda spark: str(tmp_path))
    assert_matches_brute_force(
        spark, texts, 100, anchor_segments=options[0], wave_bytes=options[1]
    )
    assert sum("sort_shards" in plan for plan in written_plans) > 1
    columns = {
        name
        for file in tmp_path.rglob("*.parquet")
        for name in pq.read_schema(file).names
    }
    assert columns == {"doc_order", "text_hash", "segments", "firsts"}


def test_common_phrase_in_distinct_contexts_is_not_exploded_into_windows(
    spark, written_plans
):
    rng = random.Random(0)
    phrases = [rng.randbytes(26).hex() for _ in range(6)]
    texts = [
        "".join(phrase + rng.randbytes(50).hex() for phrase in phrases)
        for _ in range(99)
    ]
    assert_matches_brute_force(spark, [*texts, texts[0]], 100, anchor_segments=20)
    assert any(
        "hashpartitioning(shard" in plan and "count(1)" in plan
        for plan in written_plans
    )
    assert not any("explode(sequence" in plan for plan in written_plans)


def test_min_bytes_threshold_and_edge_case_rows(spark):
    passage = "".join(map(str, range(10, 60)))
    rows = [
        (5, f"<{passage}é"),
        (5, f"<{passage}é"),
        (6, f"[{passage[:99]}]"),
        (7, f"({passage}è"),
        (8, None),
        (9, ""),
        (None, passage),
    ]
    result = remove_repeated_passages(
        with_clashing_columns(documents(spark, rows))
    ).collect()
    assert len(result) == len(rows) and all(row.segments == "theirs" for row in result)
    assert {
        (row.doc_id, row.kept_text, *map(tuple, row.removed_spans)) for row in result
    } == {
        (5, f"<{passage}é"),
        (6, f"[{passage[:99]}]"),
        (7, "(�", (1, 102)),
        (8, ""),
        (9, ""),
        (None, "", (0, 100)),
    }


def test_empty_input(spark):
    assert remove_repeated_passages(documents(spark, [])).isEmpty()
