import os

import numpy as np
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from pqrmill.llm.arrays import GOLDEN_RATIO_64, mix
from pqrmill.llm.merge_dropout import decode, encode, segment
from pqrmill.llm.piece_model import DEFAULT_MODEL, SPACE_MARK, PieceModel
from tests.llm.texts import (
    collect_by_doc_id,
    documents,
    make_prose,
    with_clashing_columns,
)

SENTENCE = "The international committee understands segmentation. " * 10
FRAGMENTS = [
    "the",
    "ation",
    " ",
    " " * 40,
    "\n",
    "é",
    "😀",
    "ꙮ",
    "\0",
    "<s>",
    "1",
    "tion" * 20,
]
TEXTS = st.lists(
    st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join), min_size=1
)


@pytest.fixture(scope="module")
def model():
    return PieceModel.load()


@pytest.fixture(scope="module")
def library():
    path = os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
    return sentencepiece.SentencePieceProcessor(model_file=path)


def token_ids(model, texts: list[str], dropout: float):
    return segment(model, texts, np.zeros(len(texts), np.uint64), dropout)


@settings(deadline=None)
@given(TEXTS)
def test_tokens_match_sentencepiece_without_dropout(model, library, texts):
    assert token_ids(model, texts, 0).to_pylist() == library.encode(texts)


@settings(deadline=None)
@given(st.lists(st.text() | st.just(f" a{SPACE_MARK}b "), min_size=1), st.floats(0, 1))
def test_any_text_decodes_losslessly(model, library, texts, dropout):
    ids = token_ids(model, texts, dropout)
    assert model.decode(ids).to_pylist() == texts
    assert [library.decode(tokens) for tokens in ids.to_pylist()] == texts


def reference_bpe_encode(processor, text: str, dropout: float) -> list[int]:
    """Encode the whole text, applying the highest-scoring non-dropped merge until none remain."""
    pieces = list(enumerate(f" {text}".replace(" ", SPACE_MARK)))
    while True:
        candidates = []
        for index, ((offset, left), (_, right)) in enumerate(zip(pieces, pieces[1:])):
            merged_id = processor.piece_to_id(left + right)
            sample = (
                mix(
                    np.array([offset], np.uint64) * GOLDEN_RATIO_64
                    ^ np.uint64(merged_id)
                ).item()
                / 2**64
            )
            if merged_id != processor.unk_id() and sample >= dropout:
                candidates.append(
                    (-processor.get_score(merged_id), index, offset, left + right)
                )
        if not candidates:
            return [processor.piece_to_id(piece) for _, piece in pieces]
        _, index, *piece = min(candidates)
        pieces[index : index + 2] = [piece]


@pytest.mark.parametrize("text", [SENTENCE[:110], "nationalisation" * 9, " " * 70])
def test_dropout_matches_brute_force(model, library, text):
    assert token_ids(model, [text], 0.3).to_pylist() == [
        reference_bpe_encode(library, text, 0.3)
    ]


def test_token_count_increases_with_dropout(model):
    counts = [
        len(token_ids(model, [SENTENCE], dropout)[0]) for dropout in (0, 0.1, 0.5, 1)
    ]
    assert counts == sorted(set(counts)) and counts[-1] == len(SENTENCE) + 1


def test_tokens_depend_on_seed_and_document_but_not_on_partitioning(spark, model):
    def encode_docs(seed: int, num_partitions: int) -> list[list[int]]:
        docs = documents(spark, [(1, SENTENCE), (2, SENTENCE)], num_partitions)
        rows_by_id = collect_by_doc_id(encode(docs, model, seed=seed))
        return [rows_by_id[1].token_ids, rows_by_id[2].token_ids]

    baseline = encode_docs(0, 1)
    assert (
        baseline == encode_docs(0, 3)
        and baseline != encode_docs(1, 1)
        and baseline[0] != baseline[1]
    )


def test_edge_case_rows_round_trip(spark, model):
    rows = [
        (1, None),
        (2, ""),
        (3, SENTENCE),
        (3, SENTENCE),
        (None, make_prose(100_000, 1)),
    ]
    encoded_df = encode(with_clashing_columns(documents(spark, rows)), model)
    result = decode(encoded_df, model).collect()
    assert len(result) == len(rows) and all(
        row.lossless and row.row == "theirs" for row in result
    )
    assert {(row.doc_id, row.text) for row in result} == {
        (doc_id, text or "") for doc_id, text in rows
    }
    assert len({tuple(row.token_ids) for row in result}) == 3
    assert encode(documents(spark, []), model).isEmpty()


def test_decode_handles_null_special_and_invalid_ids(spark, model, library):
    word_id = library.piece_to_id(f"{SPACE_MARK}the")
    lead_byte_id = library.piece_to_id("<0xC3>")
    rows = [(None,), ([1, word_id, None, -5, 99_999, word_id, 2],), ([lead_byte_id],)]
    result = decode(
        spark.createDataFrame(rows, "token_ids array<int>"), model
    ).collect()
    assert [row.text for row in result] == ["", "the the", "�"]
