"""SentencePiece ids from the prefix table against the sentencepiece library itself."""

from __future__ import annotations

import hashlib
import os
import random

import pytest
import sentencepiece
from sentencepiece import sentencepiece_model_pb2 as proto

from issueflow.llm import jobs, pieces

ODD = [None, "", " ", "   ", "\n", "a", " a  b ", "▁a ▁ b", "<s> </s> <0x0A>", "x\x00y", "aaaaaaa", "é😀漢字 ゼ", "word, word. (word)", " " * 100, "ab" * 5000]


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def library(path):
    return sentencepiece.SentencePieceProcessor(model_file=path)


def test_ids_are_those_of_the_library(path, library):
    use = pieces.read_vocabulary(path)
    codec = pieces.Codec(use)
    rng = random.Random(3)
    signs, known = "ab \n\t's.,(éth漢字梦ゼ벨😀 ▁\x00\x1c²०09ßİ<|/s>_-  ", [t for t in use.texts if t]
    texts = [t or "" for t in ODD]
    texts += ["".join(rng.choice(signs) for _ in range(rng.randint(0, 40))) for _ in range(8000)]
    texts += ["".join(rng.choice(known) for _ in range(rng.randint(0, 20))) for _ in range(8000)]
    for text in texts:
        ids = codec.encode(text)
        assert ids.tolist() == library.encode(text, add_eos=True), text
        assert codec.decode(ids).decode() == library.decode(ids.tolist()), text


def test_whole_table_digests(spark, path, library, scratch):
    rng = random.Random(5)
    texts = [*ODD, *("".join(rng.choice("abcde éß.\n") for _ in range(rng.randint(1, 300))) for _ in range(200)), "twice", "twice"]
    rows = [(i if text != "twice" else 7, text, i) for i, text in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id bigint, text string, ids int").repartition(3).write.parquet(f"{scratch}/documents.parquet")
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    want = []
    for i, text, _ in rows:
        ids = library.encode(text or "", add_eos=True)
        want.append((i, len(ids), digest(" ".join(map(str, ids))), digest(library.decode(ids))))
    found = jobs.piece_documents(spark, scratch)
    assert sorted(map(tuple, found.collect())) == sorted(want)
    spark.createDataFrame([], "doc_id bigint, text string").write.parquet(f"{scratch}/none/documents.parquet")
    assert jobs.piece_documents(spark, f"{scratch}/none").count() == 0


def test_other_models_are_refused(path, scratch):
    model = proto.ModelProto()
    with open(path, "rb") as file:
        model.ParseFromString(file.read())
    model.normalizer_spec.remove_extra_whitespaces = True
    with open(f"{scratch}/other.model", "wb") as file:
        file.write(model.SerializeToString())
    with pytest.raises(ValueError):
        pieces.read_vocabulary(f"{scratch}/other.model")
