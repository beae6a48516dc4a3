"""Tests for secret scanning. All credentials in this file are fake."""

import re
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pqrmill.llm.automata import compile_patterns
from pqrmill.llm.secret_scan import (
    BASE_RULES,
    DEFAULT_RULES,
    SecretRule,
    SecretScanner,
    find_secrets,
)
from tests.llm import brute_force
from tests.llm.texts import (
    collect_by_doc_id,
    documents,
    make_prose,
    with_clashing_columns,
)

FRAGMENTS = [
    *["token", "SECRET", "api_key", "apikey", "passwd", "PassWord", "ſecret", "AKIA"],
    *[
        "=",
        ":",
        " ",
        "'",
        '"',
        "\n",
        "é",
        "😀",
        "x",
        "abc123",
        "ABCDEF01",
        "0123456789abcdef",
    ],
]


@pytest.fixture(scope="module")
def scanner():
    return SecretScanner(DEFAULT_RULES)


def spans(scanner, *texts: str) -> list[list[tuple]]:
    results = scanner(pa.array(texts, pa.string())).to_pylist()
    return [[tuple(span.values()) for span in matches] for matches in results]


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), min_size=5, max_size=80), min_size=1)
)
def test_base_rule_spans_match_backtracking_regex_engine(scanner, fragments):
    texts = ["".join(parts) for parts in fragments]
    base_kinds = {rule.kind for rule in BASE_RULES}
    actual = [
        [span for span in matches if span[0] in base_kinds]
        for matches in spans(scanner, *texts)
    ]
    assert actual == [brute_force.find_base_secrets(text) for text in texts]


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("token=1234567", []),
        ("é token = '12345678'", [("assign", 2, 19)]),
        ("token=secret: 12345678", []),
        ("AKIA" + "X" * 11, []),
        ("AKIA" + "X" * 12, [("access", 0, 16)]),
        ("a" * 31, []),
        ("token=" + "a" * 900, [("assign", 0, 906), ("hex", 6, 906)]),
        ("ghp_" + "x" * 36, [("github", 0, 40)]),
        ("-----BEGIN EC PRIVATE KEY-----", [("private_key", 0, 30)]),
        ("ftp://someone:made-up@example.org:21/", [("url_password", 3, 22)]),
    ],
)
def test_spans_at_rule_thresholds(scanner, text, expected):
    assert spans(scanner, text) == [expected]


def test_matches_do_not_cross_document_boundaries(scanner):
    assert spans(scanner, "token=", "12345678 " + "a" * 16, "a" * 16) == [[], [], []]


@pytest.mark.parametrize(
    ("opening", "filling"), [("", "0189abef"), ("eyJ", "QUJD0x-_"), ("token", " " * 8)]
)
def test_five_megabyte_candidate_match_uses_bounded_memory(scanner, opening, filling):
    text = f"é {opening}{filling * 640_000}: 12345678 AKIA{'X' * 16}"
    tracemalloc.start()
    actual = spans(scanner, "secret=abcdefgh", text)
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert actual == [[("assign", 0, 15)], brute_force.find_base_secrets(text)]
    assert peak_bytes < 150_000_000


@pytest.mark.parametrize("closing", ["\nZm9v\n-----END RSA PRIVATE KEY-----", ""])
def test_private_key_span_includes_body(scanner, closing):
    key = "-----BEGIN RSA PRIVATE KEY-----" + f"\n{'bWFkZSB1cCB4' * 5}" * 80 + closing
    second_start = len(key) + len("\nand so on ")
    expected = [
        ("private_key", 0, len(key)),
        ("private_key", second_start, second_start + len(key)),
    ]
    assert spans(scanner, f"{key}\nand so on " * 2) == [expected]


def test_automata_are_minimal():
    n_dead_states = 1
    assert len(compile_patterns(["(a|b)*abb"]).accepts) == 4 + n_dead_states
    assert len(compile_patterns(["aa*|a{2,5}|a?a"]).accepts) == 2 + n_dead_states


@settings(deadline=None)
@given(
    st.sampled_from(
        ["(ab|a)*c", "a{2,3}[^a]?", "(?i:A+)b|c*", "(a?b?){2}c", "[^bc]b{0,2}"]
    ),
    st.text("abcA", max_size=6),
)
def test_automata_agree_with_re_fullmatch(pattern, text):
    for backwards in (False, True):
        automaton = compile_patterns([pattern], backwards=backwards)
        state = automaton.start
        for byte in text.encode()[:: -1 if backwards else 1]:
            state = automaton.transitions[state, byte]
        assert bool(automaton.accepts[state]) == bool(re.fullmatch(pattern, text))


def test_vectorized_states_match_sequential_walk():
    automaton = compile_patterns(["x[ab]*y"], search=True)
    content = b"abx" + b"ab" * 700 + b"yb"
    expected = [state for _, state in automaton.walk(content, range(len(content)))]
    assert automaton.states(np.frombuffer(content, np.uint8)).tolist() == expected


@pytest.mark.parametrize("value", [r"(a)\1", r"\d+", "a*", "^a"])
def test_rejects_unsupported_rule_patterns(value):
    with pytest.raises(ValueError):
        SecretScanner([SecretRule("odd", "", value)])


def test_redacts_secrets_and_handles_edge_case_rows(spark):
    long_text = make_prose(150_000, 1)
    secret_text = "ñ token=" + "a" * 32 + " and AKIA" + "X" * 16 + "."
    rows = [
        (1, None),
        (2, ""),
        (3, secret_text),
        (3, secret_text),
        (None, f"{long_text} passwd:12345678"),
    ]
    result_df = find_secrets(with_clashing_columns(documents(spark, rows)))
    results = collect_by_doc_id(result_df)
    assert result_df.count() == 5 and results[1].row == "theirs"
    assert [(results[n].secrets, results[n].redacted) for n in (1, 2)] == [
        ([], None),
        ([], ""),
    ]
    assert results[3].redacted == "ñ [assign] and [access]."
    assert list(map(tuple, results[None].secrets)) == [
        ("assign", len(long_text) + 1, len(long_text) + 16)
    ]
    assert find_secrets(documents(spark, [])).isEmpty()
