import hashlib
import os
import random
from collections import Counter

import pytest
import sentencepiece
from tokenizers import Tokenizer, decoders

from ledgerlake.llm import token_links
from ledgerlake.llm.token_links import align_texts, document_links, with_link_counts

# Texts made up for the test.
ODD = [
    None, "", " ", "  ", "a", " a", "a ", "a  b", "a \n b\n\n  c\t ", "naïve 日本語 🙂 x", "▁ low line", "<s> <|endoftext|> <0x41>",
    "\x1c \x85 \xa0a", "it's 12,000.50 $", "ha " * 300, "x" * 5000, "ﬁ ① é",
]


@pytest.fixture(scope="module")
def paths():
    return [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def brute_force(texts, paths):
    """Whole texts aligned one at a time, every A-B pair of occurrences compared by its end."""
    a, b = Tokenizer.from_file(paths[0]), sentencepiece.SentencePieceProcessor(model_file=paths[1])
    a.encode_special_tokens = True
    found, counts = [], Counter()
    for text in texts:
        whole = " " + (text or "")
        encoded = a.encode(whole, add_special_tokens=False)
        b_ids = b.encode(text or "")
        b_bytes = [
            bytes([int(b.id_to_piece(i)[1:-1], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode()
            for i in b_ids
        ]
        if not text or b"".join(b_bytes) != whole.encode() or decoders.ByteLevel().decode(encoded.tokens) != whole:
            found.append((0, 0, [], []))
            continue
        a_ends, b_ends, end = [], [], 0
        for token in encoded.tokens:
            end += len(token)  # one character a byte
            a_ends.append(end)
        end = 0
        for piece in b_bytes:
            end += len(piece)
            b_ends.append(end)
        links = [(a_ends.index(e), i) for i, e in enumerate(b_ends) if e in set(a_ends)]
        groups, last = [], (-1, -1)
        for i, j in links:
            groups.append(
                ",".join(map(str, encoded.ids[last[0] + 1 : i + 1])) + "|" + ",".join(map(str, b_ids[last[1] + 1 : j + 1]))
            )
            last = (i, j)
        pairs = [(encoded.ids[i], b_ids[j]) for i, j in links]
        counts.update(pairs)
        found.append((len(encoded.ids), len(b_ids), groups, pairs))
    highest = {}
    for (_, j), n in counts.items():
        highest[j] = max(n, highest.get(j, 0))
    return [
        (n_a, n_b, len(groups), ";".join(groups), sum(counts[p] == highest[p[1]] for p in pairs), sum(counts[p] for p in pairs))
        for n_a, n_b, groups, pairs in found
    ]


def test_odd_rows_equal_brute_force(spark, paths, monkeypatch):
    rng = random.Random(2)
    pieces = ["word", " ", "  ", "\n", " the", "'s", "12", "é", "　", "!?", " a", "\x1d", "\t"]
    texts = [*ODD, ODD[9], *["".join(rng.choices(pieces, k=60)) for _ in range(80)]]
    documents = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, part int")
    aligned = align_texts(documents.repartition(70), *paths)
    monkeypatch.setattr(token_links, "FAN_IN", 4)  # several rounds of merging
    got = {r["id"]: r for r in with_link_counts(aligned).collect()}
    want = brute_force(texts, paths)
    assert len(got) == len(texts)
    for i, row in enumerate(want):
        r = got[i]
        assert (r["n_a"], r["n_b"], r["n_groups"], r["groups"], r["n_best"], r["count_sum"]) == row, texts[i]


def test_tables_without_links(spark, paths):
    schema = "doc_id long, text string"
    assert with_link_counts(align_texts(spark.createDataFrame([], schema), *paths)).collect() == []
    got = with_link_counts(align_texts(spark.createDataFrame([(1, None)], schema), *paths)).collect()
    assert [tuple(r) for r in got] == [(1, 0, 0, 0, "", 0, 0)]


def test_every_document_equals_brute_force(spark, data_root, paths):
    folder = f"{data_root}/sf0.001"
    rows = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()
    got = {r["doc_id"]: tuple(r)[1:] for r in document_links(spark, folder).collect()}
    for (doc_id, _), (n_a, n_b, n, groups, best, total) in zip(rows, brute_force([r["text"] for r in rows], paths), strict=True):
        digest = hashlib.sha256(groups.encode()).hexdigest() if groups else ""
        assert got[doc_id] == (n_a, n_b, n, n, best, total, digest)


def test_new_pieces_are_aligned_together(paths, monkeypatch):
    calls, aligned = [], token_links.Aligner._aligned
    monkeypatch.setattr(token_links.Aligner, "_aligned", lambda self, *pieces: calls.append(1) or aligned(self, *pieces))
    aligner = token_links.Aligner(*paths)
    places = aligner.places([" one", " two", " \x1c", " one"])
    assert len(calls) == 1 and places.tolist() == [0, 1, 2, 0]
    assert all(aligner.groups[:2])
