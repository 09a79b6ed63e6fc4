"""Byte-level BPE ids of whole texts, and texts of ids, by halves joined up a tree.

A text is cut in two until the parts are short; those are encoded as they are.
Joining two parts encodes a window around their boundary anew. The window
grows on both sides until it ends where a text surely splits: before white
space that follows another character. No match of the split pattern crosses
such a place, so ids outside the window cannot change.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from functools import cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, BinaryType, BooleanType, IntegerType, StructField, StructType

from tickwright.llm import words as w
from tickwright.session import ship_package

#: How a text splits before byte pairs merge within each match.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Characters encoded at once, and in the first window on each side of a boundary.
PART, WINDOW = 16_384, 64

_SURE = re.compile(r"(?<=[^\s\x1c-\x1f\x85])(?=[ \t\n\r])")


@cache
def _encoding(ranks: bytes):
    import tiktoken

    pairs = {base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks.splitlines()) if a}
    return tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=pairs, special_tokens={})


def _tail(text: str, window: int) -> int:
    """Where the last sure split of a text lies, or 0."""
    while window < len(text):
        if found := [m.start() for m in _SURE.finditer(text, len(text) - window)]:
            return found[-1]
        window *= 4
    return max((m.start() for m in _SURE.finditer(text)), default=0)


def _head(text: str) -> int:
    """Where the first sure split of a text lies, or its end."""
    found = _SURE.search(text, 1)
    return found.start() if found else len(text)


def encode(encode_part, text: str, part: int = PART, window: int = WINDOW) -> list[int]:
    """The ids of a text, given a function that encodes a short one."""
    if len(text) <= max(part, 1):
        return encode_part(text)
    middle = len(text) // 2
    left, right = text[:middle], text[middle:]
    cut, end = _tail(left, window), _head(right)
    before, after = encode(encode_part, left, part, window), encode(encode_part, right, part, window)
    before = before[:len(before) - len(encode_part(left[cut:]))]
    return before + encode_part(left[cut:] + right[:end]) + after[len(encode_part(right[:end])):]


def decode(decode_part, ids: list[int], part: int = PART) -> bytes:
    """The bytes of a list of ids: those of its halves, one after the other."""
    if len(ids) <= max(part, 1):
        return decode_part(ids)
    middle = len(ids) // 2
    return decode(decode_part, ids[:middle], part) + decode(decode_part, ids[middle:], part)


def ranks_file(folder: str | None = None, name: str = "byte_bpe_50k.tiktoken") -> bytes:
    """The content of a rank file; the folder defaults to the environment variable TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def _replace(batch: pa.RecordBatch, name: str, values: pa.Array) -> pa.RecordBatch:
    columns = dict(zip(batch.schema.names, batch.columns, strict=True)) | {name: values}
    return pa.RecordBatch.from_arrays(list(columns.values()), list(columns))


def with_ids(documents: DataFrame, ranks: bytes, part: int = PART) -> DataFrame:
    """``documents`` with ``ids`` (array<int>), the byte-pair ids of the column text.

    ``ranks`` is the content of a rank file (see :func:`ranks_file`); a task
    gets it once. Special tokens are ordinary text. A null or empty text has
    no ids. A column of that name is replaced.
    """
    spark = documents.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast(ranks)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        one = _encoding(shared.value).encode_ordinary
        for batch in w.blocks(batches, 1 << 20):
            texts = batch.column(batch.schema.names.index("text"))
            yield _replace(batch, "ids", pa.array([encode(one, t.as_py() or "", part) for t in texts], pa.list_(pa.int32())))

    typed = documents.drop("ids").schema.add("ids", ArrayType(IntegerType()))
    return documents.drop("ids").mapInArrow(rows, typed)


def with_checked_ids(documents: DataFrame, ranks: bytes, part: int = PART) -> DataFrame:
    """``documents`` with ``ids`` as :func:`with_ids` adds them, and ``restored``: whether they decode to the text.

    One Python step does both. Columns of those names are replaced.
    """
    spark = documents.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast(ranks)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = _encoding(shared.value)
        for batch in w.blocks(batches, 1 << 20):
            texts = [t.as_py() or "" for t in batch.column(batch.schema.names.index("text"))]
            ids = [encode(encoding.encode_ordinary, t, part) for t in texts]
            same = [decode(encoding.decode_bytes, x, part) == t.encode() for t, x in zip(texts, ids, strict=True)]
            yield _replace(_replace(batch, "ids", pa.array(ids, pa.list_(pa.int32()))), "restored", pa.array(same, pa.bool_()))

    rest = documents.drop("ids", "restored")
    return rest.mapInArrow(rows, StructType([*rest.schema, StructField("ids", ArrayType(IntegerType())), StructField("restored", BooleanType())]))


def with_decoded(tokens: DataFrame, ranks: bytes, part: int = PART) -> DataFrame:
    """``tokens`` with ``decoded`` (binary), the bytes that its column ids stands for; none for null ids."""
    spark = tokens.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast(ranks)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        one = _encoding(shared.value).decode_bytes
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                few = batch.slice(at, 256)
                ids = few.column(few.schema.names.index("ids"))
                yield _replace(few, "decoded", pa.array([decode(one, x.as_py() or [], part) for x in ids], pa.binary()))

    return tokens.drop("decoded").mapInArrow(rows, tokens.drop("decoded").schema.add("decoded", BinaryType()))
