"""Token ids of texts by byte-level BPE, and the bytes that token ids stand for.

The vocabulary is a local rank file; its content is broadcast, so executors need no copy.
Texts are first parted at places where a token always ends: before white space that follows
other characters.  So very long texts are encoded piece by piece, with the same tokens as
in one go.  Long runs of white space, on which the split pattern would exhaust the stack,
are encoded as the one piece (or all but the last character) that the pattern makes of them.

Token ids are stored as little-endian unsigned 32-bit integers, the form that training
programs map into memory.  Missing texts count as empty and have no tokens; repeated rows
are encoded each.  Missing ids, and ids that the vocabulary lacks, decode to a missing value.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession

from retail_lake.llm.tokens import slices

#: How texts are split before bytes are merged; belongs to the vocabulary.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: White space as the split pattern knows it.
SPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: Characters encoded at a time, and the length from which white space is encoded apart.
PIECE, LONG_SPACE = 1 << 18, 1 << 12

_long_space = re.compile(f"[{SPACE}]{{{LONG_SPACE},}}")
_boundary = re.compile(f"(?<=[^{SPACE}])(?=[{SPACE}])")


def read_vocabulary(spark: SparkSession, rank_file: str) -> Broadcast:
    """The content of a local rank file (lines of a base64 token and its rank) for all executors."""
    with open(rank_file, "rb") as file:
        return spark.sparkContext.broadcast(file.read())


@lru_cache(maxsize=4)
def encodings(content: bytes, pattern: str) -> tuple[tiktoken.Encoding, tiktoken.Encoding]:
    """One encoding that splits by ``pattern`` and one that takes a text as a single piece."""
    ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, content.splitlines())}
    return tuple(tiktoken.Encoding(name, pat_str=p, mergeable_ranks=ranks, special_tokens={})
                 for name, p in (("split", pattern), ("whole", r"(?s).+")))


def parts(text: str) -> Iterator[tuple[str, bool]]:
    """Consecutive parts of ``text`` that can be encoded apart, and whether each is a single piece."""
    at = 0
    for run in _long_space.finditer(text) if len(text) >= LONG_SPACE else ():
        yield from _pieces(text, at, run.start())
        # The last space before a word belongs to that word.
        at = run.end() - (run.end() < len(text))
        yield text[run.start():at], True
    yield from _pieces(text, at, len(text))


def _pieces(text: str, at: int, end: int) -> Iterator[tuple[str, bool]]:
    while at < end:
        cut = _boundary.search(text, at + PIECE, end) if end - at > PIECE else None
        upto = cut.start() if cut else end
        yield text[at:upto], False
        at = upto


def encode_text(text: str, content: bytes, pattern: str = SPLIT_PATTERN) -> np.ndarray:
    """Token ids of one text."""
    split, whole = encodings(content, pattern)
    found = [(whole if single else split).encode_to_numpy(part, disallowed_special=()) for part, single in parts(text)]
    return found[0] if len(found) == 1 else np.concatenate([np.zeros(0, np.uint32), *found])


def encode(docs: DataFrame, vocabulary: Broadcast, pattern: str = SPLIT_PATTERN) -> DataFrame:
    """``doc_id`` and ``tokens`` of each row of ``docs`` (doc_id, text)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            tokens = [encode_text(text or "", vocabulary.value, pattern).astype("<u4").tobytes() for text in batch["text"].to_pylist()]
            yield pa.record_batch([batch["doc_id"], pa.array(tokens, pa.binary())], ["doc_id", "tokens"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, tokens binary")


def decode_tokens(tokens: bytes | None, content: bytes, pattern: str = SPLIT_PATTERN) -> bytes | None:
    """The bytes that stored token ids stand for; they need not be valid UTF-8."""
    encoding, _ = encodings(content, pattern)
    if tokens is None or len(tokens) % 4:
        return None
    ids = np.frombuffer(tokens, "<u4")
    return None if (ids > encoding.max_token_value).any() else encoding.decode_bytes(ids.tolist())


def decode(encoded: DataFrame, vocabulary: Broadcast) -> DataFrame:
    """``doc_id``, ``tokens`` and their ``bytes`` for each row of ``encoded`` (doc_id, tokens)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [decode_tokens(tokens, vocabulary.value) for tokens in batch["tokens"].to_pylist()]
            yield pa.record_batch([batch["doc_id"], batch["tokens"], pa.array(found, pa.binary())], ["doc_id", "tokens", "bytes"])

    return encoded.select("doc_id", "tokens").mapInArrow(run, "doc_id long, tokens binary, bytes binary")
