"""Test Merkle manifests of small synthetic tables against a pure-Python reference tree."""

import pytest
from pyspark.sql import functions as F

from pqrmill.llm import queries
from pqrmill.llm.merkle import MerkleManifest, compute_root_from_proof
from tests.build import sort_nulls_first, collect_sorted
from tests.llm import brute_force
from tests.llm.brute_force import sha256
from tests.llm.texts import with_clashing_columns

FIELDS = ["doc_id", "lang", "text"]
SCHEMA = "doc_id bigint, lang string, text string"
# Partition sizes at and around block boundaries. The last two keys sort differently in UTF-16.
PARTITION_SIZES = {
    None: 3,
    "": 1,
    "de": 16,
    "en": 37,
    "fr": 9,
    "～": 4,
    "\U0001f600": 5,
}
ROWS = [
    (7 * n - 20, lang, f"é{n}")
    for lang, size in PARTITION_SIZES.items()
    for n in range(size)
]
ROWS += [
    (None, "en", "no id"),
    (1, "en", None),
    (1, "en", ""),
    (2, "en", "x" * 500_000),
]
ROWS += [(8, "fr", "é4")] * 3


def summary(rows) -> list[tuple]:
    return sort_nulls_first(
        (leaf, tuple(map(tuple, steps)), *rest) for leaf, steps, *rest in rows
    )


@pytest.mark.parametrize(("arity", "block_nodes"), [(2, 4), (3, 9)])
def test_proofs_match_brute_force(spark, arity, block_nodes, written_plans):
    df = with_clashing_columns(spark.createDataFrame(ROWS, SCHEMA))
    df = df.withColumns(dict.fromkeys(["tree", "position", "block", "top"], F.lit(0)))

    manifest = MerkleManifest.build(
        df, FIELDS, "doc_id", "lang", arity, None, block_nodes
    )
    computed_root = compute_root_from_proof("leaf", "proof")
    actual = manifest.proofs().select(
        "leaf", "proof", "subroot", "root", computed_root, "partition"
    )

    rows = sorted(
        ROWS, key=lambda row: (row[0] is None, row[0], brute_force.merkle_leaf(*row))
    )
    leaves = [brute_force.merkle_leaf(*row) for row in rows]
    langs = [row[1] for row in rows]
    proofs = brute_force.merkle_proofs(langs, leaves, arity)
    expected = (
        (leaf, *proof, proof[2], lang)
        for leaf, proof, lang in zip(leaves, proofs, langs)
    )
    assert summary(actual.collect()) == summary(expected)
    assert manifest.root() == proofs[0][2]
    plans = "\n".join(written_plans)
    assert "lag(" in plans and "lead(" in plans
    assert (
        "Python" not in plans
        and "Arrow" not in plans
        and "SinglePartition" not in plans
    )


def test_stored_manifest_detects_modified_deleted_and_inserted_rows(spark, tmp_path):
    schema = "doc_id bigint, source string, lang string, n_chars bigint, text string"
    original_rows = [
        (1, "s", "en", 1, "é"),
        (2, None, "en", 0, ""),
        (3, "s", "en", 1, "c"),
    ]
    updated_rows = [
        original_rows[0],
        original_rows[0],
        (2, "", "en", 0, None),
        (4, "s", "en", 1, "d"),
    ]
    for name, rows in {"first": original_rows, "later": updated_rows}.items():
        spark.createDataFrame(rows, schema).write.parquet(
            f"{tmp_path}/{name}/documents.parquet"
        )

    queries.document_proofs(spark, tmp_path / "first", tmp_path / "manifest")
    report = queries.verified_documents(
        spark, tmp_path / "later", tmp_path / "manifest"
    )

    a, b, c = map(sha256, ["1:11:s2:en1:12:é", "1:2-2:en1:00:", "1:31:s2:en1:11:c"])
    root = sha256(sha256(a, b), sha256(c))
    modified_leaf = sha256("1:20:2:en1:0-")
    assert collect_sorted(report) == [
        (1, a, root, root, sha256(b, sha256(c)), root, True),
        (
            2,
            b,
            root,
            root,
            sha256(a, sha256(c)),
            sha256(sha256(a, modified_leaf), sha256(c)),
            False,
        ),
        (3, c, root, root, sha256(sha256(a, b)), None, False),
    ]
    manifest = MerkleManifest(spark, tmp_path / "manifest")
    assert collect_sorted(
        manifest.unlisted(spark.createDataFrame(updated_rows, schema)), "id"
    ) == [(2,), (4,)]


@pytest.mark.parametrize("rows", [[], [(None, None, None)]], ids=["no row", "one row"])
def test_handles_empty_and_single_row_inputs(spark, rows):
    df = spark.createDataFrame(rows, SCHEMA)
    manifest = MerkleManifest.build(df, FIELDS)
    assert manifest.root() == (sha256("---") if rows else None)
    assert collect_sorted(manifest.verify(df), "proof", "verified") == [
        ([], True)
    ] * len(rows)


def test_rejects_arity_below_two(spark):
    with pytest.raises(ValueError, match="two children"):
        MerkleManifest.build(spark.range(3), ["id"], "id", arity=1)
