"""Byte-level BPE: texts to token ids and back, with a local rank file.

Token ids are kept as packed little-endian unsigned 32-bit integers, the layout
of training shards, so ``numpy.frombuffer(tokens, "<u4")`` reads them.
"""

from __future__ import annotations

import base64
import functools
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm.text_arrays import sliced

#: How a text is split before merging: contractions, then words, numbers and symbols with
#: at most one space before them, then white space.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

PART_CHARS = 1 << 16

# The split pattern never matches across the start of white space, so a text may be cut there.
_SAFE_CUT = re.compile(r"\S(?= )")
# White space as the split pattern sees it, in runs that are too long for its look-ahead.
_LONG_SPACE = re.compile(r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{10000,}")


class ByteTokens:
    """Encodes texts of any length and decodes ids to the exact bytes."""

    def __init__(self, ranks_path: str, pattern: str = PATTERN):
        with open(ranks_path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.splitting = tiktoken.Encoding("ranks", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
        self.whole = tiktoken.Encoding("one_match", pat_str="(?s:.+)", mergeable_ranks=ranks, special_tokens={})

    def encode(self, text: str) -> bytes:
        """The packed ids of the whole text."""
        if len(text) <= PART_CHARS and not _LONG_SPACE.search(text):
            return self._packed(self.splitting, text)
        ids, start = [], 0
        for run in _LONG_SPACE.finditer(text):
            # all of the run is one match, but for its last character where more text follows
            end = run.end() - (run.end() < len(text))
            ids += [self._packed(self.splitting, part) for part in _parts(text[start : run.start()])]
            ids.append(self._packed(self.whole, text[run.start() : end]))
            start = end
        ids += [self._packed(self.splitting, part) for part in _parts(text[start:])]
        return b"".join(ids)

    def decode(self, tokens: bytes) -> bytes:
        return self.splitting.decode_bytes(np.frombuffer(tokens, "<u4").tolist())

    @staticmethod
    def _packed(encoding: tiktoken.Encoding, text: str) -> bytes:
        return encoding.encode_to_numpy(text).astype("<u4").tobytes()


def _parts(text: str) -> Iterator[str]:
    """The text in parts of about ``PART_CHARS`` that have the same matches as the whole."""
    start = 0
    while start < len(text):
        cut = _SAFE_CUT.search(text, start + PART_CHARS)
        end = cut.end() if cut else len(text)
        yield text[start:end]
        start = end


@functools.lru_cache(maxsize=2)
def _byte_tokens(ranks_path: str) -> ByteTokens:
    return ByteTokens(ranks_path)


def _with_column(table: DataFrame, source: str, name: str, convert) -> DataFrame:
    """Adds the binary column ``name``, made from each value of ``source`` by ``convert()``."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        made = convert()
        for batch in sliced(batches, source):
            values = [made(value) for value in batch.column(source).to_pylist()]
            yield batch.append_column(name, pa.array(values, pa.binary()))

    schema = table.withColumn(name, F.lit(b"")).schema
    return table.mapInArrow(add, schema)


def encode_texts(
    documents: DataFrame, ranks_path: str, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Columns ``id``, ``n_tokens`` and ``tokens`` (packed ids), one row per document.

    Null and empty texts have no tokens; repeated rows stay, and no other column
    is read.  ``ranks_path`` is a rank file that every executor can read.
    Strings that look like special tokens are ordinary text.
    """
    texts = documents.select(F.col(id_column).alias("id"), F.coalesce(text_column, F.lit("")).alias("text"))
    encoded = _with_column(texts, "text", "tokens", lambda: _byte_tokens(ranks_path).encode)
    n_tokens = F.floor(F.octet_length("tokens") / 4).cast("long")
    return encoded.select("id", n_tokens.alias("n_tokens"), "tokens")


def decode_tokens(encoded: DataFrame, ranks_path: str) -> DataFrame:
    """``encoded`` with the column ``decoded``: the exact bytes that its ``tokens`` stand for.

    No tokens, or null, give no bytes.  The bytes need not be valid UTF-8 where ids were cut.
    """
    filled = encoded.withColumn("tokens", F.coalesce("tokens", F.lit(b"")))
    return _with_column(filled, "tokens", "decoded", lambda: _byte_tokens(ranks_path).decode)


def document_round_trips(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document encoded and decoded again, with digests of its ids and of its decoded bytes."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    encoded = encode_texts(spark.read.parquet(f"{sf_dir}/documents.parquet"), ranks)
    return decode_tokens(encoded, ranks).select(
        F.col("id").alias("doc_id"),
        "n_tokens",
        F.sha2("tokens", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
