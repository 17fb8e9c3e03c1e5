"""SentencePiece encoding and decoding, by matching all pieces against a suffix array of each batch of text."""

from dockside.llm.pieces.codec import decode_pieces, encode_pieces, encode_verified
from dockside.llm.pieces.vocabulary import Vocabulary, default_model_file

__all__ = [
    "Vocabulary",
    "decode_pieces",
    "default_model_file",
    "encode_pieces",
    "encode_verified",
]
