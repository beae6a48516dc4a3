"""Token ids for many texts at once, from a tokenizer file of the `tokenizers` library.

A byte-level BPE tokenizer never merges a visible character with a space or line feed after it, nor
a letter with a punctuation mark. So texts can be cut there into *words* without changing an id, and
the library is asked only about the few words that the encoder has not met yet. Any other kind of
tokenizer gets whole texts.
"""

import json
import os
import string
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, pre_tokenizers

from pqrmill.llm.arrays import changes, from_list_array, sizes_to_offsets, to_list_array
from pqrmill.llm.tokenizer_files import resolve_tokenizer_path

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
# The definition travels to every executor.
MAX_TOKENIZER_BYTES = 1 << 26
REMEMBERED_WORDS = 1 << 21

_ID_LIST_TYPE = pa.list_(pa.uint32())
_SEQUENCE_BYTES = 1 << 11
_SEQUENCE_BATCH_SIZE = 64


def _get_string_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The offsets and the bytes of a string column without nulls."""
    joined = pc.binary_join(to_list_array([0, len(texts)], texts), "")[0].as_buffer()
    return sizes_to_offsets(pc.binary_length(texts).to_numpy()), np.frombuffer(
        joined, np.uint8
    )


def _to_string_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    buffers = pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)
    return pa.StringArray.from_buffers(len(offsets) - 1, *buffers)


def _build_word_break_table(added_tokens: list[dict]) -> np.ndarray:
    """For each pair of bytes, whether a text may be cut between them: never in an added token."""
    breaks = np.zeros((256, 256), bool)
    breaks[ord("!") : ord("~") + 1, list(b" \n")] = True
    breaks[
        np.ix_(list(string.ascii_letters.encode()), list(string.punctuation.encode()))
    ] = True
    for token in added_tokens:
        content = list(token["content"].encode())
        breaks[content[:-1], content[1:]] = False
    return breaks


def _token_sizes(definition: dict) -> np.ndarray | None:
    """The number of bytes that each id stands for, if texts may be cut into words."""
    model = definition["model"]
    splitter = definition["pre_tokenizer"] or {}
    added = {token["content"]: token for token in definition["added_tokens"]}
    decorations = ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    context_rules = ("lstrip", "rstrip", "single_word")
    if (
        definition["normalizer"]
        or (model["type"], splitter.get("type")) != ("BPE", "ByteLevel")
        or splitter["add_prefix_space"]
        or not splitter["use_regex"]
        or any(model[name] for name in decorations)
        or not model["vocab"].keys() >= set(pre_tokenizers.ByteLevel.alphabet())
        or any(token[rule] for token in added.values() for rule in context_rules)
    ):
        return None
    known = {number: len(text) for text, number in model["vocab"].items()}
    known |= {token["id"]: len(text.encode()) for text, token in added.items()}
    return np.array(
        [known.get(number, 0) for number in range(max(known) + 1)], np.int32
    )


class TextEncoder:
    """Encodes whole texts, without special tokens, truncation or padding.

    It is made from a file, by default `byte_bpe_50k.json` in `TOKENIZER_DIR`, and sent to tasks.
    """

    def __init__(self, path: str | None = None):
        file = Path(path or resolve_tokenizer_path(DEFAULT_TOKENIZER))
        if file.stat().st_size > MAX_TOKENIZER_BYTES:
            raise ValueError(f"{file} is too large to be sent to every executor")
        tokenizer = Tokenizer.from_file(str(file))
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._definition = tokenizer.to_str()
        definition = json.loads(self._definition)
        self._token_sizes = _token_sizes(definition)
        self._breaks = _build_word_break_table(definition["added_tokens"])
        self._tokenizer: Tokenizer | None = None
        self._forget()

    @property
    def cuts_words(self) -> bool:
        """Whether this tokenizer gives the same ids for words as for the texts that hold them."""
        return self._token_sizes is not None

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The offsets and the ids of the texts; null counts as empty."""
        texts = texts.cast(pa.string()).fill_null("")
        if not self.cuts_words:
            return from_list_array(self._ask_library(texts))
        offsets, data = _get_string_buffers(texts)
        is_cut = np.zeros(len(data) + 1, bool)
        is_cut[1:-1] = self._is_break(data[:-1], data[1:])
        is_cut[offsets] = True
        cuts = np.flatnonzero(is_cut)
        words = _to_string_array(data, cuts).dictionary_encode()
        word_offsets, ids = from_list_array(
            self._recall(words.dictionary).take(words.indices)
        )
        return word_offsets[np.searchsorted(cuts, offsets)], ids

    def _is_break(self, before: np.ndarray, after: np.ndarray) -> np.ndarray:
        return self._breaks.ravel()[before.astype(np.uint16) << 8 | after]

    def _forget(self) -> None:
        self._words, self._word_ids = pa.array([], pa.string()), pa.array(
            [], _ID_LIST_TYPE
        )

    def _recall(self, words: pa.Array) -> pa.ListArray:
        """The ids of distinct words."""
        if (
            len(self._words) > REMEMBERED_WORDS
            or self._words.nbytes > 16 * REMEMBERED_WORDS
        ):
            self._forget()
        # Looking the many known words up among the few given ones keeps the hash table small.
        places = pc.index_in(self._words, words)
        numbers = np.full(len(words), -1)
        numbers[places.drop_null()] = np.flatnonzero(places.is_valid())
        new = np.flatnonzero(numbers < 0)
        numbers[new] = len(self._words) + np.arange(len(new))
        unknown = words.take(new)
        self._words = pa.concat_arrays([self._words, unknown])
        self._word_ids = pa.concat_arrays([self._word_ids, self._encode_words(unknown)])
        return self._word_ids.take(numbers)

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        """Words go to the library in a row wherever a word break lies between them."""
        offsets, data = _get_string_buffers(words)
        opens_sequence = changes(offsets // _SEQUENCE_BYTES)
        opens_sequence[1:-1] |= ~self._is_break(
            data[offsets[1:-1] - 1], data[offsets[1:-1]]
        )
        opens_sequence[-1] = True
        _, ids = from_list_array(
            self._ask_library(_to_string_array(data, offsets[opens_sequence]))
        )
        return to_list_array(
            np.searchsorted(sizes_to_offsets(self._token_sizes[ids]), offsets), ids
        )

    def _ask_library(self, texts: pa.Array) -> pa.ChunkedArray:
        if self._tokenizer is None:
            # A task has one core.
            os.environ["TOKENIZERS_PARALLELISM"] = "false"
            self._tokenizer = Tokenizer.from_str(self._definition)
        parts = []
        for start in range(0, len(texts), _SEQUENCE_BATCH_SIZE):
            batch = texts.slice(start, _SEQUENCE_BATCH_SIZE).to_pylist()
            encodings = self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            )
            parts.append(
                pa.array([encoding.ids for encoding in encodings], _ID_LIST_TYPE)
            )
        return pa.chunked_array(parts, _ID_LIST_TYPE)
