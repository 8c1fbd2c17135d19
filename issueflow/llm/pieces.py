"""SentencePiece BPE ids from a table that holds the last token of every prefix.

The ids of a text's prefix are the first ids of the text, but for the last one,
and each prefix has exactly one last token. An automaton names the tokens that
end at a position; the one that follows the last token of what is before it
without merging across the border is the one. Ids are then read off backwards.
Time grows with the length of a text, however its merges nest.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2 as proto

from issueflow.llm.tokens import SUMMARY, id_column, id_lists, summaries

_MARK = "▁"  # stands for a space in a model's pieces
_KEPT_STRETCHES = 200_000
_KEPT_CHARS = 48
_NONE = -1


@dataclass(frozen=True, eq=False)
class Vocabulary:
    """Pieces by id, with spaces as spaces.

    built has the two parts whose merge makes a piece; single characters have
    none, and pieces that merging never makes are left out.
    """

    texts: tuple[str, ...]
    scores: dict[str, float]
    ids: dict[str, int]
    built: dict[str, tuple[str, str] | None]
    bytes_from: int  # id of byte 0; the others follow
    end: int


def last_merge(piece: str, scores: dict[str, float]) -> tuple[str, str] | None:
    """The last two parts left when a piece's characters are merged, best score and leftmost first."""
    parts = list(piece)
    while len(parts) > 2:
        joined = [scores.get(a + b, -np.inf) for a, b in zip(parts, parts[1:])]
        best = max(joined)
        if best == -np.inf:
            return None
        at = joined.index(best)
        parts[at : at + 2] = [parts[at] + parts[at + 1]]
    return parts[0], parts[1]


def read_vocabulary(path: str) -> Vocabulary:
    """The vocabulary of a sentencepiece BPE model with byte fallback that leaves characters as they are."""
    model = proto.ModelProto()
    with open(path, "rb") as file:
        model.ParseFromString(file.read())
    kind, normal = proto.ModelProto.SentencePiece, model.normalizer_spec
    plain = normal.add_dummy_prefix and normal.escape_whitespaces and not normal.remove_extra_whitespaces
    if model.trainer_spec.model_type != proto.TrainerSpec.BPE or not model.trainer_spec.byte_fallback:
        raise ValueError("expected a BPE model with byte fallback")
    if normal.precompiled_charsmap or not plain or model.trainer_spec.treat_whitespace_as_suffix:
        raise ValueError("expected a model that only marks spaces and puts one in front")
    if any(p.type in (kind.USER_DEFINED, kind.UNUSED) for p in model.pieces):
        raise ValueError("user-defined and unused pieces are not supported")
    texts = tuple(p.piece.replace(_MARK, " ") if p.type == kind.NORMAL else "" for p in model.pieces)
    scores = {t: p.score for t, p in zip(texts, model.pieces) if t}
    built = {t: last_merge(t, scores) if len(t) > 1 else None for t in scores}
    built = {t: parts for t, parts in built.items() if parts or len(t) == 1}
    if any(len(part) > 1 and scores[part] < scores[t] for t, parts in built.items() for part in parts or ()):
        raise ValueError("a piece must not score above its parts")
    first = [i for i, p in enumerate(model.pieces) if p.type == kind.BYTE]
    if [model.pieces[i].piece for i in first] != [f"<0x{b:02X}>" for b in range(256)] or first[-1] - first[0] != 255:
        raise ValueError("byte pieces must be complete and in order")
    return Vocabulary(texts, scores, {t: i for i, t in enumerate(texts) if t}, built, first[0], model.trainer_spec.eos_id)


class _Follows(dict):
    """Whether one token can follow others: merging never joins parts across their border.

    Anything can follow the start of a text and a character that is no piece.
    """

    def __init__(self, use: Vocabulary, token: int):
        super().__init__({_NONE: True})
        self.use, self.token = use, token

    def beside(self, token: int, side: int) -> list[str]:
        """What lies at one side of a token while its characters merge, from a character to the whole."""
        part, parts = self.use.texts[token], []
        while part:
            parts.append(part)
            halves = self.use.built[part]
            part = halves[side] if halves else ""
        return parts[::-1]

    def __missing__(self, before: int) -> bool:
        scores = self.use.scores
        left, right = self.beside(before, 1), self.beside(self.token, 0)
        i = j = 0
        while True:
            across = scores.get(left[i] + right[j], -np.inf)
            grows_left = scores[left[i + 1]] if i + 1 < len(left) else -np.inf
            grows_right = scores[right[j + 1]] if j + 1 < len(right) else -np.inf
            # Of equal scores the leftmost merges first: within the left token, then across, then within the right.
            if across > grows_left and across >= grows_right:
                self[before] = False
                return False
            if grows_left == grows_right == -np.inf:
                self[before] = True
                return True
            if grows_left >= grows_right:
                i += 1
            else:
                j += 1


class Codec(dict):
    """Encodes texts and decodes ids. Holds the ids of short stretches met before, as 32-bit integers."""

    def __init__(self, use: Vocabulary):
        self.use = use
        self.tokens = ahocorasick.Automaton()
        for text in use.built:
            self.tokens.add_word(text, (len(text) - 1, use.ids[text], _Follows(use, use.ids[text])))
        self.tokens.make_automaton()
        self.sizes = [len(t) for t in use.texts]
        self.spelt = [t.encode() for t in use.texts]
        self.spelt[use.bytes_from : use.bytes_from + 256] = [bytes([b]) for b in range(256)]
        self.split = re.compile(self._stretches()).findall

    def _stretches(self) -> str:
        """A pattern of parts that no token crosses.

        In most models spaces only begin tokens, some characters are in none, and
        no letter stands before a mark. What holds is read from the pieces.
        """
        held = {pair for t in self.use.scores for pair in zip(t, t[1:])}
        if any(b == " " != a for a, b in held):
            return r"(?s).+"
        ascii_ = [c for c in map(chr, range(128)) if c != " "]
        lone = [c for c in ascii_ if c not in self.use.scores]
        letters = "A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u024f"
        after = {b for a, b in held if re.match(f"[{letters}]", a)}
        ends = "".join(map(re.escape, [" ", *(c for c in ascii_ if c not in after)]))
        alone = "".join(map(re.escape, lone))
        return rf" *[{letters}]++(?=[{ends}]|\Z)| *[^ {alone}]+| +" + (f"|[{alone}]" if alone else "")

    def __missing__(self, stretch: str) -> bytes:
        last = [_NONE] * (len(stretch) + 1)  # by where a prefix ends: at 0 nothing comes before
        for end, (back, token, follows) in self.tokens.iter(stretch):
            if last[end + 1] < 0 and follows[last[end - back]]:
                last[end + 1] = token
        ids, at = [], len(stretch)
        while at:
            token = last[at]
            if token == _NONE:  # a character that is no piece stands as its bytes
                ids += [self.use.bytes_from + b for b in reversed(stretch[at - 1].encode())]
                at -= 1
            else:
                ids.append(token)
                at -= self.sizes[token]
        found = np.array(ids[::-1], np.int32).tobytes()
        if len(stretch) <= _KEPT_CHARS:
            self[stretch] = found
        return found

    def encode(self, text: str) -> np.ndarray:
        """Ids of a text and the end id."""
        if len(self) > _KEPT_STRETCHES:
            self.clear()
        stretches = self.split(" " + text.replace(_MARK, " ")) if text else []
        return np.frombuffer(b"".join([*map(self.__getitem__, stretches), self.use.end.to_bytes(4, "little")]), np.int32)

    def decode(self, ids: np.ndarray) -> bytes:
        """The text of ids in UTF-8, without the space that encoding puts in front."""
        return b"".join(map(self.spelt.__getitem__, ids.tolist())).removeprefix(b" ")


@lru_cache(maxsize=1)
def codec(use: Vocabulary) -> Codec:
    """One codec for each worker process."""
    return Codec(use)


class PieceTokenizer:
    """Column functions that give texts' ids, an end id last, and the text of ids.

    Null and empty texts have the end id alone, which decodes to an empty text.
    Names of special tokens in a text are ordinary text. Decoding expects ids that
    spell whole characters, as those of encode() do.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.vocabulary = spark.sparkContext.broadcast(read_vocabulary(path))

    def encode(self, text: Column) -> Column:
        shared = self.vocabulary

        def encoded(column: pa.Array) -> pa.Array:
            use = codec(shared.value)
            return id_column([use.encode(x or "") for x in column.to_pylist()])

        return F.arrow_udf(encoded, "array<int>")(text.cast("string"))

    def decode(self, ids: Column) -> Column:
        shared = self.vocabulary

        def decoded(column: pa.Array) -> pa.Array:
            use = codec(shared.value)
            return pa.array([use.decode(r).decode(errors="replace") for r in id_lists(column)], pa.string())

        return F.arrow_udf(decoded, "string")(ids)

    def summarise(self, text: Column) -> Column:
        """n_tokens, ids_sha256 (of decimal ids with one space between them) and decoded_sha256 of each text, encoded once."""
        shared = self.vocabulary

        def summarised(column: pa.Array) -> pa.Array:
            use = codec(shared.value)
            return summaries(column, lambda texts: map(use.encode, texts), use.decode, lambda ids: " ".join(map(str, ids.tolist())).encode())

        return F.arrow_udf(summarised, SUMMARY)(text.cast("string"))
