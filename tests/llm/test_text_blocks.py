import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from pqrmill.llm.arrays import merge_spans, rebatch_by_key
from pqrmill.llm.text_blocks import TextBlock, iter_block_slices, build_word_byte_table


def test_block_slices_cover_all_texts_without_splitting():
    texts = pa.array(["aaaa", None, "b" * 30, "", "cc", "dd"])
    assert [
        texts[row_slice].to_pylist() for row_slice in iter_block_slices(texts, 10)
    ] == [
        ["aaaa", None, "b" * 30],
        ["", "cc", "dd"],
    ]
    assert not list(iter_block_slices(texts[:0]))


@settings(deadline=None)
@given(st.lists(st.text("ab\0é ", max_size=60), max_size=8))
def test_hashes_match_iff_words_are_equal(texts):
    block = TextBlock.of(pa.array(texts, pa.string()))
    words = block.words(build_word_byte_table(b"[^ ]"))
    hashes = block.hash_spans(words.starts, words.ends).tolist()
    expected = [word for text in texts for word in text.split(" ") if word]
    assert (
        len(set(zip(hashes, expected, strict=True)))
        == len(set(hashes))
        == len(set(expected))
    )


def test_converts_byte_offsets_to_per_text_code_point_offsets():
    block = TextBlock.of(pa.array(["é😀x", "ñy"]))
    assert block.code_points_before(np.array([0, 2, 6, 7, 8, 10])).tolist() == [
        0,
        1,
        2,
        3,
        0,
        1,
    ]


def test_merges_adjacent_and_nested_spans():
    starts, ends = merge_spans(np.array([9, 0, 1, 5]), np.array([11, 5, 2, 7]))
    assert (starts.tolist(), ends.tolist()) == ([0, 9], [7, 11])


def test_rebatching_keeps_each_key_in_one_batch():
    batch_keys = [[1, 1], [1, 2], [2], [], [3], [3, 4]]
    batches = (
        pa.record_batch({"key": pa.array(keys, pa.int64())}) for keys in batch_keys
    )
    groups = [table["key"].to_pylist() for table in rebatch_by_key(batches, "key")]
    assert groups == [[1, 1, 1], [2, 2], [3, 3], [4]]
