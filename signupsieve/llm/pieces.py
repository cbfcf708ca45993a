"""Load the fixed vocabulary of a public SentencePiece model."""

from __future__ import annotations

import os
from dataclasses import dataclass
from typing import NamedTuple

from sentencepiece import SentencePieceProcessor

DEFAULT_MODEL_FILE = "piece_bpe_32k.model"
# The symbol SentencePiece uses to represent a space.
SPACE_MARK = "▁"
# Detects normalisation: any normaliser would modify this string.
_NORMALISATION_PROBE = " ﬁ  Á\t\n "


class Piece(NamedTuple):
    """A regular vocabulary piece, with ``SPACE_MARK`` replaced by a space in its text."""

    id: int
    text: str
    score: float


@dataclass(frozen=True)
class PieceModel:
    """The vocabulary and model settings needed for encoding and decoding.

    Attributes:
        pieces: The regular (non-special) pieces.
        byte_ids: The ids of the 256 byte pieces, used to encode out-of-vocabulary characters.
        size: The vocabulary size, including control symbols.
        merges_pairs: Whether scores are BPE merge priorities rather than log probabilities.
        prefix: The string prepended to every text: either a space or empty.
    """

    pieces: tuple[Piece, ...]
    byte_ids: tuple[int, ...]
    size: int
    merges_pairs: bool
    prefix: str

    def spellings(self) -> list[bytes]:
        """Return the bytes that each id decodes to; empty for control symbols."""
        bytes_by_id = {
            piece_id: bytes([byte]) for byte, piece_id in enumerate(self.byte_ids)
        }
        bytes_by_id |= {piece.id: piece.text.encode() for piece in self.pieces}
        return [bytes_by_id.get(piece_id, b"") for piece_id in range(self.size)]


def _supports_nbest_encoding(processor: SentencePieceProcessor) -> bool:
    """Detect a unigram model by its n-best support; the library has no direct model type check."""
    try:
        processor.nbest_encode("a", nbest_size=2)
    except RuntimeError:
        return False
    return True


def load_piece_model(path: str | None = None) -> PieceModel:
    """Load a model file, defaulting to ``DEFAULT_MODEL_FILE`` in ``$TOKENIZER_DIR``.

    The file is read only on the driver.

    Raises:
        ValueError: If the model is not lossless because it normalises text or lacks byte fallback.
    """
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL_FILE)
    processor = SentencePieceProcessor(model_file=str(path))
    byte_ids = tuple(processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256))
    normalised = processor.normalize(_NORMALISATION_PROBE).replace(SPACE_MARK, " ")
    if not normalised.endswith(_NORMALISATION_PROBE) or not all(
        map(processor.is_byte, byte_ids)
    ):
        raise ValueError(f"{path} must have byte fallback and leave text unnormalised")

    special_checks = (
        processor.is_byte,
        processor.is_control,
        processor.is_unknown,
        processor.is_unused,
    )
    pieces = tuple(
        Piece(
            n, processor.id_to_piece(n).replace(SPACE_MARK, " "), processor.get_score(n)
        )
        for n in range(len(processor))
        if not any(is_special(n) for is_special in special_checks)
    )
    is_bpe = not _supports_nbest_encoding(processor)
    prefix = normalised.removesuffix(_NORMALISATION_PROBE)
    return PieceModel(pieces, byte_ids, len(processor), is_bpe, prefix)
