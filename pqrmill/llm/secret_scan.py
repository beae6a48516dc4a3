"""Credential detection in text, using a single deterministic finite automaton (DFA) for all rules."""

import dataclasses
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pqrmill.llm.arrays import sizes_to_offsets, to_list_array
from pqrmill.llm.automata import compile_patterns
from pqrmill.llm.documents import (
    packed,
    make_text_udf,
    unpack_with_results,
    text_or_empty,
)
from pqrmill.llm.text_blocks import TextBlock

SPANS_TYPE = "array<struct<kind: string, start: bigint, end: bigint>>"


@dataclasses.dataclass(frozen=True)
class SecretRule:
    """A rule that matches a `context`, such as a key name or vendor prefix, followed by a `value`.

    Matches are leftmost-longest and non-overlapping. Matches with fewer than `min_value` bytes
    after the longest context match are then discarded.
    """

    kind: str
    context: str
    value: str
    min_value: int = 1

    @property
    def pattern(self) -> str:
        """The regular expression for a full match."""
        return f"(?:{self.context})(?:{self.value})"


BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?""",
        r"[A-Za-z0-9+/_.=-]+",
        8,
    ),
    SecretRule("access", r"AKIA", r"[A-Z0-9]+", 12),
    SecretRule("hex", r"", r"[0-9a-f]{32,}"),
)
_KEY_LABEL = r"((RSA|DSA|EC|OPENSSH|ENCRYPTED) )?PRIVATE KEY-----"
# Match a private key through its END line or, if that is missing, through its base64 lines.
_KEY_BODY = rf"(-?[^-])*-----END {_KEY_LABEL}"
_TRUNCATED_KEY_BODY = r"([\r\n ]+[A-Za-z0-9+/=]{16,})*"
# Publicly documented key and token formats.
FORMAT_RULES = (
    SecretRule(
        "private_key",
        r"-----BEGIN ",
        rf"{_KEY_LABEL}({_KEY_BODY}|{_TRUNCATED_KEY_BODY})",
    ),
    SecretRule("github", r"gh[oprsu]_|github_pat_", r"[A-Za-z0-9_]+", 36),
    SecretRule("slack", r"xox[abprs]-", r"[A-Za-z0-9-]+", 10),
    SecretRule("stripe", r"[rs]k_live_", r"[A-Za-z0-9]+", 24),
    SecretRule("google", r"AIza", r"[A-Za-z0-9_-]+", 35),
    SecretRule("jwt", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.", r"[A-Za-z0-9_-]+", 16),
    SecretRule("bearer", r"Bearer ", r"[A-Za-z0-9+/_.=~-]+", 20),
    SecretRule("url_password", r"://[A-Za-z0-9_.%-]+:", r"[^\x00- /:@]+@", 4),
)
DEFAULT_RULES = BASE_RULES + FORMAT_RULES


class _SpanLocator:
    """Locates the match spans of one rule in texts already known to contain a match."""

    def __init__(self, rule: SecretRule):
        self.min_value = rule.min_value
        self.forward = compile_patterns([rule.pattern])
        self.reverse = compile_patterns(
            [rule.pattern], search=True, backwards=True, every_end=True
        )
        self.context = compile_patterns([rule.context])
        if self.forward.accepts[self.forward.start]:
            raise ValueError(f"rule {rule.kind} matches the empty string")

    def _matches(self, content: bytes) -> Iterator[tuple[int, int]]:
        """Yield `(start, end)` for each match, using a reverse scan to find all possible starts."""
        states = self.reverse.states(np.frombuffer(content, np.uint8)[::-1])
        start_mask = (self.reverse.accepts != 0)[states][::-1].tobytes()
        end = 0
        while (start := start_mask.find(True, end)) >= 0:
            end = self.forward.match_end(content, start, len(content))
            if end - self.context.match_end(content, start, end) >= self.min_value:
                yield start, end

    def spans(self, block: TextBlock, text_indices: np.ndarray) -> list[list[int]]:
        """Return the block-relative start and end byte offsets of matches in the selected texts."""
        starts = block.offsets[text_indices]
        ends = block.offsets[text_indices + 1]
        content = b"".join(block.content[start:end] for start, end in zip(starts, ends))
        matches = np.array(list(self._matches(content)), np.int64).reshape(-1, 2)
        offsets = sizes_to_offsets(ends - starts)
        parent_indices = np.searchsorted(offsets, matches[:, :1], side="right") - 1
        return (matches + starts[parent_indices] - offsets[parent_indices]).tolist()


class SecretScanner:
    """Scanner that compiles rules into DFA transition tables, whose size depends only on the rules."""

    def __init__(self, rules: Sequence[SecretRule]):
        self.kinds = pa.array([rule.kind for rule in rules], pa.string())
        self.combined = compile_patterns([rule.pattern for rule in rules], search=True)
        self.delimiters = [_SpanLocator(rule) for rule in rules]

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        """Return the secret spans in each text. A single pass determines which rules match."""
        block = TextBlock.of(texts)
        states = self.combined.states(block.data)
        rule_bitmasks = np.bitwise_or.reduceat(
            self.combined.accepts[states], block.offsets[:-1]
        )
        matches = []
        for rule_idx, locator in enumerate(self.delimiters):
            if len(text_indices := np.flatnonzero(rule_bitmasks >> rule_idx & 1)):
                matches += [
                    (start, rule_idx, end)
                    for start, end in locator.spans(block, text_indices)
                ]
        starts, rule_indices, ends = (
            np.array(sorted(matches), np.int64).reshape(-1, 3).T
        )
        spans = pa.StructArray.from_arrays(
            [
                self.kinds.take(rule_indices),
                *block.code_points_before(np.stack([starts, ends])),
            ],
            ["kind", "start", "end"],
        )
        return to_list_array(np.searchsorted(starts, block.offsets), spans)


def find_secrets(
    docs: DataFrame, rules: Sequence[SecretRule] = DEFAULT_RULES
) -> DataFrame:
    """Add a `secrets` column of (`kind`, `start`, `end`) spans and a `redacted` text column.

    Spans are zero-based, end-exclusive code point ranges, ordered by start and then by rule.
    Spans from different rules may overlap. No shuffle is required.

    Each row is scanned independently and in full, regardless of its id or any duplicates.
    Null or empty text has no spans and is returned unchanged. Empty input produces an empty
    result, and existing columns with the output names are overwritten.
    """
    scanner = SecretScanner(rules)

    def scan_block(texts: pa.Array) -> pa.StructArray:
        spans = scanner(texts)
        redacted = pa.array(map(_redact, texts, spans.to_pylist()), pa.string())
        return pa.StructArray.from_arrays([spans, redacted], ["spans", "redacted"])

    scan_udf = make_text_udf(scan_block, f"spans {SPANS_TYPE}, redacted string")
    return unpack_with_results(
        packed(docs).withColumn("found", scan_udf(text_or_empty())),
        secrets=F.col("found.spans"),
        redacted=F.coalesce("found.redacted", "row.text"),
    )


def _redact(text: pa.StringScalar, spans: list[dict]) -> str | None:
    """Replace each span, or run of overlapping spans, with `[kind]`. Return None if there are none."""
    if not spans:
        return None
    original, parts, cursor = text.as_py(), [], 0
    for span in spans:
        if span["start"] >= cursor:
            parts += [original[cursor : span["start"]], f"[{span['kind']}]"]
        cursor = max(cursor, span["end"])
    return "".join([*parts, original[cursor:]])
