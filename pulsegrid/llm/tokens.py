"""Byte-level BPE encoding and decoding of whole corpora with a rank file.

The driver reads the rank file once and ships its bytes; each Python worker
builds one encoder. Long texts are encoded in pieces. A piece ends only between
a character that is not white space and white space, where no match of the split
pattern can reach across, so the ids are those of the whole text.
"""

from __future__ import annotations

import base64
import functools
import os
import re
from collections.abc import Iterator

import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsegrid.llm.common import read_documents

# Contractions, words, numbers and other signs with the space before them, and white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Characters encoded at once, up to the next safe boundary.
PIECE_CHARS = 100_000

BOUNDARY = re.compile(r"(?<=\S)(?=[ \n])")


@functools.lru_cache(maxsize=4)
def encoder(ranks: bytes, pattern: str = SPLIT_PATTERN) -> tiktoken.Encoding:
    """Encoder for the contents of a rank file: a base64 token and its rank on each line."""
    pairs = (line.split() for line in ranks.splitlines() if line)
    return tiktoken.Encoding("ranks", pat_str=pattern, mergeable_ranks={base64.b64decode(t): int(r) for t, r in pairs}, special_tokens={})


def pieces(text: str, size: int = PIECE_CHARS) -> Iterator[str]:
    """Parts of a text that encode independently, each of ``size`` characters or up to the next boundary after."""
    start = 0
    while len(text) - start > size:
        found = BOUNDARY.search(text, start + size)
        if not found:
            break
        yield text[start : found.start()]
        start = found.start()
    yield text[start:]


def encode(text: str, encoding: tiktoken.Encoding, size: int = PIECE_CHARS) -> list[int]:
    return [token for piece in pieces(text, size) for token in encoding.encode_ordinary(piece)]


def rank_file(folder: str | None = None, name: str = "byte_bpe_50k.tiktoken") -> bytes:
    """A rank file's contents, from ``folder`` or else from the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def token_ids(spark: SparkSession, text: str | Column, ranks: bytes) -> Column:
    """The ids of a text as an array; a null text has none."""
    shared = spark.sparkContext.broadcast(ranks)

    @F.arrow_udf("array<int>")
    def ids(texts: pa.Array) -> pa.Array:
        encoding = encoder(shared.value)
        return pa.array([encode(t.as_py() or "", encoding) for t in texts], pa.list_(pa.int32()))

    return ids(text)


def decoded(spark: SparkSession, ids: str | Column, ranks: bytes) -> Column:
    """The bytes that an array of ids stands for, which need not be valid UTF-8."""
    shared = spark.sparkContext.broadcast(ranks)

    @F.arrow_udf("binary")
    def data(rows: pa.Array) -> pa.Array:
        encoding = encoder(shared.value)
        return pa.array([encoding.decode_bytes(r.values.to_numpy().tolist() if r.is_valid else []) for r in rows], pa.binary())

    return data(ids)


def round_trip(docs: DataFrame, key: str = "doc_id", text: str = "text", folder: str | None = None) -> DataFrame:
    """``(key, n_tokens, ids_sha256, decoded_sha256)``: digests of each text's ids and of what they decode to.

    The digest of the ids is over their decimal numbers, joined by one space.
    Null texts count as empty; repeated rows come back repeated.
    """
    spark = docs.sparkSession
    ranks = rank_file(folder)
    encoded = docs.select(F.col(key), token_ids(spark, text, ranks).alias("_ids"))
    return encoded.select(
        key,
        F.size("_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("_ids", " "), 256).alias("ids_sha256"),
        F.sha2(decoded(spark, "_ids", ranks), 256).alias("decoded_sha256"),
    )


def document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Each document's number of tokens, with digests of its ids and of the decoded bytes."""
    return round_trip(read_documents(spark, root))
