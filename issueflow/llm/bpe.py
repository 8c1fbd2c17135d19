"""Byte-level BPE run by sentencepiece, from a plain list of ranked tokens.

A sentencepiece model is written directly from the vocabulary: each token's
bytes become characters, one for one, its score is its negative rank, and the
normaliser leaves everything as it is. Merging the best-scored pair first is
then the same as merging the lowest rank first, so pre-tokens get the ids that
byte-level BPE gives them. Decoding maps the pieces' characters back to bytes.
"""

from __future__ import annotations

import base64
import re
from functools import lru_cache
from itertools import accumulate, chain

import numpy as np
import pyarrow as pa
import regex
import sentencepiece
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2

from issueflow.llm.tokens import SUMMARY, id_column, id_lists, portions, summaries

#: Splits a text into pre-tokens; merges never cross their borders.
PRE_TOKENS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

# The same split for the built-in expressions, which are faster. Both agree on texts of
# characters up to U+024F other than these few separators and numbers.
_PLAIN_TOKENS = r"'s|'t|'re|'ve|'m|'ll|'d| ?[^\W\d_]+| ?\d+| ?(?:[^\s\w]|_)+|\s+(?!\S)|\s+"
_NOT_PLAIN = re.compile("[\x1c-\x1f\u00b2\u00b3\u00b9\u00bc-\u00be\u0250-\U0010ffff]")

_FIRST = 0x100  # byte b stands as the character _FIRST + b: no space, and nothing a normaliser would touch
_TO_TEXT = {b: _FIRST + b for b in range(256)}
_KEPT_PIECES = 200_000
_GROUP_CHARS = 1 << 20


def read_ranks(path: str) -> list[bytes]:
    """Tokens of a rank file (base64 token and rank on each line), in rank order."""
    with open(path, "rb") as lines:
        ranked = {int(rank): base64.b64decode(token) for token, rank in map(bytes.split, filter(bytes.strip, lines))}
    if sorted(ranked) != list(range(len(ranked))):
        raise ValueError("ranks must run from 0 without gaps")
    return [ranked[i] for i in range(len(ranked))]


def as_characters(token: bytes) -> str:
    return token.decode("latin-1").translate(_TO_TEXT)


def piece_model(tokens: list[bytes]) -> bytes:
    """A serialised sentencepiece BPE model whose ids are the tokens' ranks."""
    model = sentencepiece_model_pb2.ModelProto()
    for rank, token in enumerate(tokens):
        model.pieces.add(piece=as_characters(token), score=-float(rank))
    model.pieces.add(piece="<unk>", score=0.0, type=sentencepiece_model_pb2.ModelProto.SentencePiece.UNKNOWN)
    trainer, normal = model.trainer_spec, model.normalizer_spec
    trainer.model_type = sentencepiece_model_pb2.TrainerSpec.BPE
    trainer.unk_id, trainer.bos_id, trainer.eos_id, trainer.pad_id = len(tokens), -1, -1, -1
    trainer.vocab_size = len(tokens) + 1
    normal.name = "identity"
    normal.add_dummy_prefix = normal.remove_extra_whitespaces = normal.escape_whitespaces = False
    return model.SerializeToString()


class Codec:
    """Encodes texts and decodes ids with a model from piece_model()."""

    def __init__(self, model: bytes, pattern: str):
        self.pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.split_any = regex.compile(pattern).findall
        self.split_plain = re.compile(_PLAIN_TOKENS).findall if pattern == PRE_TOKENS else self.split_any
        self.known: dict[str, bytes] = {}  # ids of pre-tokens seen before, as 32-bit integers
        n = self.pieces.get_piece_size() - 1
        self.bytes = [bytes(ord(c) - _FIRST for c in self.pieces.id_to_piece(i)) for i in range(n)]

    def split(self, text: str) -> list[str]:
        return self.split_any(text) if _NOT_PLAIN.search(text) else self.split_plain(text)

    def learn(self, new: list[str]) -> None:
        """Encode pre-tokens; one that is a token itself is that token."""
        mapped = [as_characters(p.encode()) for p in new]
        unknown = len(self.bytes)
        pieces = [
            ids if whole == unknown else (whole,)
            for whole, ids in zip(self.pieces.piece_to_id(mapped), self.pieces.encode(mapped, num_threads=1))
        ]
        ids = np.fromiter(chain.from_iterable(pieces), np.int32).tobytes()
        ends = list(accumulate(4 * len(p) for p in pieces))
        self.known.update(zip(new, map(ids.__getitem__, map(slice, [0, *ends[:-1]], ends))))

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Ids of each text. Texts are taken in groups, so that new pre-tokens are encoded together."""
        out: list[np.ndarray] = []
        while len(out) < len(texts):
            found, size = [], 0
            for text in texts[len(out) :]:
                found.append(self.split(text))
                size += len(text)
                if size >= _GROUP_CHARS:
                    break
            if len(self.known) > _KEPT_PIECES:
                self.known.clear()
            new = {piece for pieces in found for piece in pieces if piece not in self.known}
            if new:
                self.learn(list(new))
            out += [np.frombuffer(b"".join(map(self.known.__getitem__, pieces)), np.int32) for pieces in found]
        return out

    def decode(self, ids: np.ndarray) -> bytes:
        return b"".join(map(self.bytes.__getitem__, ids.tolist()))


@lru_cache(maxsize=2)
def codec(model: bytes, pattern: str) -> Codec:
    """One codec for each worker process and model."""
    return Codec(model, pattern)


def _checked(use: Codec, texts: list[str]) -> pa.Array:
    rows = use.encode(texts)
    same = [use.decode(ids) == text.encode() for ids, text in zip(rows, texts)]
    return pa.StructArray.from_arrays([id_column(rows), pa.array(same, pa.bool_())], ["ids", "round_trip"])


class Tokenizer:
    """Column functions that encode whole texts to ids and decode ids to bytes.

    A null or empty text has no ids, and no ids decode to no bytes. There are no
    special tokens: strings that look like them are ordinary text.
    """

    def __init__(self, spark: SparkSession, tokens: list[bytes], pattern: str = PRE_TOKENS):
        self.model = spark.sparkContext.broadcast((piece_model(tokens), pattern))

    def encode(self, text: Column) -> Column:
        shared = self.model

        def encoded(column: pa.Array) -> pa.Array:
            use = codec(*shared.value)
            return id_column([ids for texts in portions(column) for ids in use.encode([x or "" for x in texts.to_pylist()])])

        return F.arrow_udf(encoded, "array<int>")(text.cast("string"))

    def decode(self, ids: Column) -> Column:
        shared = self.model

        def decoded(column: pa.Array) -> pa.Array:
            use = codec(*shared.value)
            return pa.array([use.decode(r) for r in id_lists(column)], pa.binary())

        return F.arrow_udf(decoded, "binary")(ids)

    def encode_and_check(self, text: Column) -> Column:
        """ids of each text, encoded once, and whether they decode to it (round_trip)."""
        shared = self.model

        def checked(column: pa.Array) -> pa.Array:
            use = codec(*shared.value)
            parts = [_checked(use, [x or "" for x in texts.to_pylist()]) for texts in portions(column)]
            return pa.concat_arrays(parts) if parts else _checked(use, [])

        return F.arrow_udf(checked, "struct<ids: array<int>, round_trip: boolean>")(text.cast("string"))

    def summarise(self, text: Column) -> Column:
        """n_tokens, ids_sha256 (of ids as little-endian unsigned 32-bit integers) and decoded_sha256 of each text, encoded once."""
        shared = self.model

        def summarised(column: pa.Array) -> pa.Array:
            use = codec(*shared.value)
            return summaries(column, use.encode, use.decode, lambda ids: ids.astype("<u4").tobytes())

        return F.arrow_udf(summarised, SUMMARY)(text.cast("string"))
