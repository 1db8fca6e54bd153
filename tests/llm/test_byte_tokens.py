import base64
import hashlib
import os
import random

import numpy as np
import pytest
import tiktoken

from ledgerlake.llm.byte_tokens import PATTERN, ByteTokens, decode_tokens, document_round_trips, encode_texts

# Texts made up for the test.
ODD = [None, "", " ", "a", "naïve café 　 日本語 🙂", "x  y\n\n z\t", "it's <|endoftext|> here", "\x1c \x85 \xa0a"]


@pytest.fixture(scope="module")
def ranks():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


@pytest.fixture(scope="module")
def plain(ranks):
    with open(ranks, "rb") as lines:
        table = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    return tiktoken.Encoding("plain", pat_str=PATTERN, mergeable_ranks=table, special_tokens={})


def test_ids_and_bytes_equal_the_library_for_odd_rows(spark, ranks, plain):
    rows = [(i, text, 1) for i, text in enumerate([*ODD, ODD[4]])]
    documents = spark.createDataFrame(rows, "doc_id long, text string, tokens int")
    got = decode_tokens(encode_texts(documents, ranks), ranks).collect()
    assert len(got) == len(rows)
    for row in got:
        text = rows[row["id"]][1] or ""
        assert np.frombuffer(row["tokens"], "<u4").tolist() == plain.encode_ordinary(text)
        assert row["n_tokens"] == len(row["tokens"]) // 4
        assert bytes(row["decoded"]) == text.encode()


def test_long_texts_are_cut_without_changing_ids(ranks, plain):
    rng = random.Random(5)
    pieces = ["word", " ", "  ", "\n", "'s", "'", "12", "é", "　", "!?", " a", "\x1d"]
    for _ in range(5):
        text = "".join(rng.choices(pieces, k=120_000))
        assert np.frombuffer(ByteTokens(ranks).encode(text), "<u4").tolist() == plain.encode_ordinary(text)


@pytest.mark.parametrize("after", ["", "x", "\x1c"])
def test_white_space_runs_of_any_length(ranks, plain, after):
    tokens = ByteTokens(ranks)
    short = "a" + " \n" * 10_000 + after
    assert np.frombuffer(tokens.encode(short), "<u4").tolist() == plain.encode_ordinary(short)
    long = "a" + " " * 2_000_000 + after
    assert tokens.decode(tokens.encode(long)) == long.encode()


def test_empty_table(spark, ranks):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert decode_tokens(encode_texts(empty, ranks), ranks).collect() == []


def test_digests_cover_every_document(spark, data_root, plain):
    folder = f"{data_root}/sf0.001"
    texts = {r["doc_id"]: r["text"] or "" for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    got = document_round_trips(spark, folder).collect()
    assert sorted(r["doc_id"] for r in got) == sorted(texts)
    for r in got:
        ids = np.array(plain.encode_ordinary(texts[r["doc_id"]]), "<u4")
        assert (r["n_tokens"], r["ids_sha256"]) == (len(ids), hashlib.sha256(ids.tobytes()).hexdigest())
        assert r["decoded_sha256"] == hashlib.sha256(texts[r["doc_id"]].encode()).hexdigest()
