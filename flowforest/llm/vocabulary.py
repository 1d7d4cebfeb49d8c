"""Load subword vocabularies from existing tokenizers into a common format.

Each piece is a byte string. Word-initial pieces are prefixed with ``WORD_START``.
"""

import math
import os
from pathlib import Path

from sentencepiece import SentencePieceProcessor

from flowforest.errors import InputError

WORD_START = b" "


def tokenizer_file(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise InputError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return str(Path(directory, name))


def read_word_pieces(path: str) -> list[bytes]:
    """Read a WordPiece vocabulary file, which has one piece per line and a ``##`` prefix on continuation pieces."""
    lines = Path(path).read_bytes().split()
    return [
        line[2:] if line.startswith(b"##") and line[2:] else WORD_START + line
        for line in lines
    ]


def read_scored_pieces(path: str) -> dict[bytes, float]:
    """Read a SentencePiece model and map each piece that fits within a word to its natural log weight.

    Unigram models store log weights directly as scores. BPE scores are integers that only rank the pieces,
    so they are converted to weights using Zipf's law. Byte-fallback pieces get the minimum weight.
    """
    model = SentencePieceProcessor(model_file=path)
    scores, fallback_bytes = {}, []
    for piece_id in range(model.get_piece_size()):
        piece = model.id_to_piece(piece_id)
        if model.is_byte(piece_id):
            fallback_bytes.append(bytes([int(piece.strip("<>"), 16)]))
        elif not (
            model.is_control(piece_id)
            or model.is_unknown(piece_id)
            or model.is_unused(piece_id)
        ):
            scores[piece.encode().replace("▁".encode(), WORD_START)] = model.get_score(
                piece_id
            )
    if all(score.is_integer() for score in scores.values()):
        ranked = sorted(scores, key=scores.get, reverse=True)
        scores = {piece: -math.log(rank) for rank, piece in enumerate(ranked, 1)}
    scores = dict.fromkeys(fallback_bytes, min(scores.values())) | scores
    return {piece: score for piece, score in scores.items() if fits_in_word(piece)}


def fits_in_word(piece: bytes) -> bool:
    """Return whether ``piece`` is non-empty and has no whitespace other than a leading ``WORD_START``."""
    unprefixed = piece.removeprefix(WORD_START)
    return bool(piece) and b"".join(unprefixed.split()) == unprefixed
