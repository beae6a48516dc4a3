import itertools
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pqrmill.llm.line_dedup import (
    hash_deletion_variants,
    remove_repeated_lines,
    is_within_edit_distance,
)
from tests.llm import brute_force
from tests.llm.texts import (
    collect_by_doc_id,
    documents,
    make_prose,
    with_clashing_columns,
)


@settings(deadline=None)
@given(st.text("abé", max_size=7), st.text("abé", max_size=7), st.integers(0, 3))
def test_edit_distance_check_matches_brute_force(left, right, max_edits):
    expected = brute_force.edit_distance(left, right) <= max_edits
    assert is_within_edit_distance(left, right, max_edits) == expected


@settings(deadline=None)
@given(
    st.lists(st.text("ab😀", min_size=1, max_size=7), min_size=1, max_size=4),
    st.integers(0, 2),
)
def test_one_hash_per_distinct_deletion_variant(lines, max_edits):
    zeros = np.zeros(len(lines), np.int64)
    batches = hash_deletion_variants(lines, zeros, zeros, max_edits)
    variants = {
        subsequence
        for line in lines
        for size in range(max(len(line) - max_edits, 0), len(line) + 1)
        for subsequence in itertools.combinations(line, size)
    }
    assert len({value for _, hashes in batches for value in hashes}) == len(variants)


def apply_random_edits(line: str, rng: random.Random) -> str:
    for _ in range(rng.randint(0, 3)):
        pos = rng.randint(0, len(line))
        line = line[:pos] + rng.choice(["", "a", "é"]) + line[pos + rng.randint(0, 1) :]
    return line


@pytest.mark.parametrize("max_edits", [0, 1, 2])
def test_dedup_of_edited_lines_matches_brute_force(spark, max_edits):
    rng = random.Random(max_edits)
    base_lines = [
        make_prose(6, size)[:size] for size in (1, 7, 8, 15, 16, 17, 23, 24, 32, 41)
    ] + ["a" * 24]
    texts = [
        "\n".join(
            apply_random_edits(line, rng) for line in rng.choices(base_lines, k=6)
        )
        for _ in range(60)
    ]
    docs = documents(spark, enumerate(texts))
    actual = collect_by_doc_id(remove_repeated_lines(docs, max_edits))
    expected = brute_force.deduplicate_lines(texts, max_edits)
    assert [actual[doc_id].text for doc_id in range(len(texts))] == expected


def test_handles_edge_case_rows(spark):
    long_line = make_prose(40_000, 1)
    rows = [
        (1, "page one of the manual\n\nend\n \nend"),
        (1, "page one of the manual\n\nend\n \nend"),
        (2, "page one of the manuals\npage one of the manaul\n\nand"),
        (3, None),
        (4, ""),
        (5, f"{long_line}\n{long_line[:999]}#{long_line[999:]}"),
        (None, "end"),
    ]
    result = remove_repeated_lines(
        with_clashing_columns(documents(spark, rows))
    ).collect()
    assert len(result) == len(rows) and all(row.lines == "theirs" for row in result)
    assert {
        (row.doc_id, row.text, row.n_lines, *row.removed_lines) for row in result
    } == {
        (1, "page one of the manual\n\nend\n ", 3, 4),
        (2, "page one of the manaul\n", 3, 0, 3),
        (3, None, 0),
        (4, "", 0),
        (5, long_line, 2, 1),
        (None, "", 1, 0),
    }


def test_handles_empty_input(spark):
    assert remove_repeated_lines(documents(spark, [])).isEmpty()
