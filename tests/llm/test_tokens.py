import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from tests.llm import odd
from tidewater.llm import tokens
from tidewater.llm.packing import best_fit, bin_completion, fewest, packed_documents, packing_digest
from tidewater.llm.queries import tokenizer_file
from tidewater.llm.tokens import Encoder, token_file_digest


@pytest.fixture(scope="module")
def encode():
    tokenizer = Tokenizer.from_file(tokenizer_file())
    return lambda text, end: tokenizer.encode(text or "", add_special_tokens=False).ids + [end]


def crc(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def test_token_files_give_back_all_ids_in_document_order(spark, data_dir, encode):
    real = spark.read.parquet(os.path.join(data_dir, "sf0.001", "documents.parquet")).select("doc_id", "text")
    docs = odd.documents(spark).select("doc_id", "text").union(real.selectExpr("doc_id + 1000", "text"))
    got = {r.doc_id: (r.start, r.n_tokens, r.ids_crc32) for r in token_file_digest(spark, docs.repartition(3), tokenizer_file()).collect()}
    start, want = 0, {}
    for row in sorted(docs.collect(), key=lambda r: -1 if r.doc_id is None else r.doc_id):
        ids = encode(row.text, 0)
        want[row.doc_id] = (start, len(ids), crc(ids))
        start += len(ids)
    assert got == want


def test_special_tokens_in_texts_have_their_own_id(encode):
    texts = ["a <|endoftext|> b", "x<|endoftext|>y", "a  <|endoftext|><|endoftext|>.b\n\n", "<|endoftext|", "<|endoftext|>", None]    # made up
    ids, bounds = Encoder(tokenizer_file()).encode(texts, 0)
    assert [ids[a:b].tolist() for a, b in zip(bounds, bounds[1:])] == [encode(text, 0) for text in texts]
    assert 50256 in ids[:bounds[1]] and bounds[1] == 5


def test_forgotten_words_are_encoded_again(monkeypatch, encode):
    monkeypatch.setattr(tokens, "KEPT_WORDS", 50)
    codec = Encoder(tokenizer_file())
    for i in range(40):                                       # made up: some words in every text, the others new each time
        texts = [f"the same words, again {i} {i * 977} x{i}y", f"the other words{i}", *(f"w{i * 7 + k}" for k in range(i % 4 * 9))]
        ids, bounds = codec.encode(texts, 0)
        assert [ids[a:b].tolist() for a, b in zip(bounds, bounds[1:])] == [encode(text, 0) for text in texts]
        assert len(codec.codes) < 150


def test_no_documents_give_no_tokens(spark):
    assert token_file_digest(spark, odd.documents(spark, []), tokenizer_file()).count() == 0
    assert packing_digest(odd.documents(spark, []), tokenizer_file()).count() == 0


def test_pieces_cover_every_document_and_fill_sequences_without_gaps(spark, data_dir, encode):
    real = spark.read.parquet(os.path.join(data_dir, "sf0.001", "documents.parquet")).select("doc_id", "text")
    docs = odd.documents(spark).select("doc_id", "text").union(real.selectExpr("doc_id + 1000", "text"))
    pieces = packed_documents(docs, tokenizer_file()).toPandas()
    texts = {r.doc_id: encode(r.text, 2) for r in docs.collect()}
    for doc_id, own in pieces.fillna({"doc_id": -1}).sort_values("piece").groupby("doc_id"):
        ids = np.concatenate([np.frombuffer(b, "<u4") for b in own["ids"]])
        assert ids.tolist() == texts[None if doc_id == -1 else doc_id]
        assert own["piece"].tolist() == list(range(len(own)))
        assert own["start"].tolist() == [0, *np.cumsum(own["length"])[:-1]]
        assert (own["length"].iloc[1:] == 1024).all()
    assert len(texts) == pieces["doc_id"].nunique(dropna=False)
    for _, own in pieces.sort_values("offset").groupby("sequence_id"):
        assert own["offset"].tolist() == [0, *np.cumsum(own["length"])[:-1]] and own["length"].sum() <= 1024
    assert pieces["sequence_id"].nunique() <= -(-pieces["length"].sum() // 1024) + 2


def test_search_finds_perfect_packings_that_best_fit_misses():
    counts = np.bincount([6, 6, 5, 5, 5, 4, 4, 3, 2], minlength=11)             # 6+4, 6+4, 5+5, 5+3+2
    assert fewest(counts, 10) == 4 and sum(t for _, t in bin_completion(counts, 10)) == 4
    rng = np.random.default_rng(3)
    for _ in range(60):
        counts = np.bincount(rng.integers(2, 9, 14), minlength=13)
        bound, first, found = fewest(counts, 12), best_fit(counts, 12), bin_completion(counts, 12)
        assert bound <= sum(t for _, t in found) <= sum(t for _, t in first)
        placed = np.zeros(13, int)
        for pattern, times in found:
            assert sum(length * copies for length, copies in pattern) <= 12
            for length, copies in pattern:
                placed[length] += copies * times
        assert (placed == counts).all()
