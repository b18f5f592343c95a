"""SentencePiece encoding and decoding against the sentencepiece library."""

from __future__ import annotations

import os
import random
from hashlib import sha256

import pytest
import sentencepiece
from sentencepiece import sentencepiece_model_pb2

from lurelake.llm.pieces import decode, encode, load_model
from lurelake.llm.queries import document_pieces

#: Letters with and without pieces of their own, spaces, marks that join with letters, and signs that maps replace or drop.
LETTERS = "aaeeinrstThE  \n\t▁éüßЖ中文日本\U0001f600ạ́Ａ　 ﬁ①ｶﾞ12.,-_/"


@pytest.fixture(scope="module")
def model_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    made = ["".join(rng.choices(LETTERS, k=rng.randrange(40))) for _ in range(800)]
    return [*made, None, "", " ", "  ", "▁", "a" * 3000, "in the " * 2000, " " * 700, "\x00", "x̣́" * 200]


def with_map(model_file: str, folder: str, rule: str, **settings) -> str:
    """A copy of the model that normalises by one of the library's character maps."""
    proto, rules = sentencepiece_model_pb2.ModelProto(), sentencepiece_model_pb2.ModelProto()
    with open(model_file, "rb") as file:
        proto.ParseFromString(file.read())
    rules.ParseFromString(sentencepiece.SentencePieceNormalizer(rule_name=rule).serialized_model_proto())
    proto.normalizer_spec.precompiled_charsmap = rules.normalizer_spec.precompiled_charsmap
    for name, value in settings.items():
        setattr(proto.normalizer_spec, name, value)
    path = os.path.join(folder, f"{rule}.model")
    with open(path, "wb") as file:
        file.write(proto.SerializeToString())
    return path


@pytest.mark.parametrize("rule", [None, "nfkc", "nmt_nfkc_cf"])
def test_pieces_places_and_texts_equal_the_library(spark, scratch, model_file, texts, rule):
    if rule:
        model_file = with_map(model_file, scratch, rule, remove_extra_whitespaces=rule == "nfkc")
    library, model = sentencepiece.SentencePieceProcessor(model_file=model_file), load_model(model_file)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr("*", "1 as ids")
    found = {r["doc_id"]: r for r in decode(encode(docs, model), model).join(encode(docs, model).select("doc_id", "ids"), "doc_id").collect()}
    assert len(found) == len(texts)
    for k, text in enumerate(texts):
        proto = library.encode((text or "").encode(), return_type="proto")
        end = len((text or "").encode())
        assert found[k]["ids"] == [p.id for p in proto.pieces] + [model.end], repr(text)
        assert found[k]["text"] == library.decode(found[k]["ids"]), repr(text)
        assert list(zip(found[k]["begins"], found[k]["ends"], strict=True)) == [(p.begin, p.end) for p in proto.pieces] + [(end, end)], repr(text)


def test_decoding_any_pieces(spark, model_file):
    library, model, rng = sentencepiece.SentencePieceProcessor(model_file=model_file), load_model(model_file), random.Random(8)
    rows = [(k, [rng.choice((rng.randrange(260), rng.randrange(32000))) for _ in range(rng.randrange(12))]) for k in range(500)]
    found = decode(spark.createDataFrame([*rows, (-1, None)], "doc_id long, ids array<int>"), model).collect()
    assert {r["doc_id"]: r["text"] for r in found} == {k: library.decode(ids) for k, ids in rows} | {-1: None}


def test_digests_of_documents(spark, scratch, model_file, texts):
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    library = sentencepiece.SentencePieceProcessor(model_file=model_file)
    expected = set()
    for k, text in enumerate(texts):
        ids = library.encode(text or "", add_eos=True)
        digests = [sha256(t.encode()).hexdigest() for t in (" ".join(map(str, ids)), library.decode(ids))]
        expected.add((k, len(ids), *digests, len((text or "").encode())))
    assert {tuple(r) for r in document_pieces(spark, scratch).collect()} == expected
    spark.read.parquet(f"{scratch}/documents.parquet").limit(0).write.parquet(f"{scratch}/none/documents.parquet")
    assert document_pieces(spark, f"{scratch}/none").count() == 0


def test_other_models_are_refused(scratch, model_file):
    path = with_map(model_file, scratch, "nfkc", escape_whitespaces=False)
    with pytest.raises(ValueError, match="byte-pair"):
        load_model(path)
