"""Array representation of a SentencePiece BPE vocabulary."""

import dataclasses
import itertools
import sys

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece

from pqrmill.llm.arrays import from_list_array
from pqrmill.llm.tokenizer_files import resolve_tokenizer_path

DEFAULT_MODEL = "piece_bpe_32k.model"
SPACE_MARK = "▁"
# Round-trips only if the model skips normalization, preserves whitespace and has byte fallback.
_LOSSLESS_PROBE = "  ﬁ Å\t\U0010fffd  "


@dataclasses.dataclass(frozen=True)
class PieceModel:
    """BPE pieces and merge rules. The id `size` represents an out-of-vocabulary character.

    Id pairs are keyed by `left * (size + 1) + right`. `merged` and `ranks` have one more entry
    than `pairs`: a sentinel at index -1 for pairs that do not merge.
    """

    size: int
    surfaces: pa.LargeBinaryArray
    byte_ids: np.ndarray
    character_ids: np.ndarray
    adjacent_characters: pd.Index
    pairs: pd.Index
    merged: np.ndarray
    ranks: np.ndarray
    prefix: str

    @classmethod
    def load(cls, path: str | None = None) -> "PieceModel":
        """Load a BPE model with byte fallback, defaulting to the one in `TOKENIZER_DIR`."""
        path = str(path or resolve_tokenizer_path(DEFAULT_MODEL))
        processor = sentencepiece.SentencePieceProcessor(model_file=path)
        if processor.decode(processor.encode(_LOSSLESS_PROBE)) != _LOSSLESS_PROBE:
            raise ValueError(
                f"{path} normalises text or lacks byte pieces, so it is not lossless"
            )
        size = processor.get_piece_size()
        special_checks = (
            processor.is_unknown,
            processor.is_control,
            processor.is_byte,
            processor.is_unused,
        )
        vocab = {
            processor.id_to_piece(piece_id).replace(SPACE_MARK, " "): piece_id
            for piece_id in range(size)
            if not any(is_special(piece_id) for is_special in special_checks)
        }
        byte_ids = [processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        surfaces = {piece_id: piece.encode() for piece, piece_id in vocab.items()}
        surfaces |= {piece_id: bytes([byte]) for byte, piece_id in enumerate(byte_ids)}
        code_point_to_id = {
            ord(piece): piece_id for piece, piece_id in vocab.items() if len(piece) == 1
        }
        character_ids = np.full(sys.maxunicode + 1, size, np.int32)
        character_ids[list(code_point_to_id)] = list(code_point_to_id.values())
        merges = {
            vocab[piece[:split]] * (size + 1) + vocab[piece[split:]]: piece_id
            for piece, piece_id in vocab.items()
            for split in range(1, len(piece))
            if piece[:split] in vocab and piece[split:] in vocab
        }
        adjacent_pairs = {
            vocab[left] * (size + 1) + vocab[right]
            for piece in vocab
            for left, right in itertools.pairwise(piece)
            if left in vocab and right in vocab
        }
        costs = [-processor.get_score(piece_id) for piece_id in merges.values()]
        return cls(
            size=size,
            surfaces=pa.array(
                [surfaces.get(n, b"") for n in range(size + 1)], pa.large_binary()
            ),
            byte_ids=np.array(byte_ids, np.int32),
            character_ids=character_ids,
            adjacent_characters=pd.Index(sorted(adjacent_pairs)),
            pairs=pd.Index(list(merges)),
            merged=np.array([*merges.values(), size], np.int32),
            ranks=np.append(np.unique(costs, return_inverse=True)[1], size).astype(
                np.int32
            ),
            prefix=(
                " "
                if processor.encode("a", out_type=str)[0].startswith(SPACE_MARK)
                else ""
            ),
        )

    def _pair_keys(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return left * np.int64(self.size + 1) + right

    def find_merges(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the index into `merged` and `ranks` for each pair of pieces."""
        return self.pairs.get_indexer(self._pair_keys(left, right))

    def may_join(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return whether each pair of characters is adjacent in any piece."""
        return self.adjacent_characters.get_indexer(self._pair_keys(left, right)) >= 0

    def decode(self, token_ids: pa.ListArray) -> pa.StringArray:
        """Decode each list of token ids to text, skipping ids that have no surface form."""
        offsets, ids = from_list_array(token_ids)
        safe_ids = np.where((ids >= 0) & (ids < self.size), ids, self.size).astype(
            np.int32
        )
        _, piece_offsets, content = self.surfaces.take(safe_ids).buffers()
        text_offsets = np.frombuffer(piece_offsets, np.int64)[offsets].tolist()
        content = content.to_pybytes()
        spans = itertools.starmap(slice, itertools.pairwise(text_offsets))
        texts = (content[span].decode(errors="replace") for span in spans)
        return pa.array([text.removeprefix(self.prefix) for text in texts], pa.string())
