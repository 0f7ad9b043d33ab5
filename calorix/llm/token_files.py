"""Token-id files: a corpus's ids in document order, as compressed, checksummed blocks.

A file set is a folder of Parquet files whose rows are blocks. A block holds whole documents: their
ids and lengths, then all token ids coded by ``idcoder``. Nothing is carried from one block to the
next, so any block can be read alone, and a damaged one is noticed by its checksum.

====================  ==============================================================
column                meaning
====================  ==============================================================
part, block           position of the block in the corpus (part first)
first_id              ids of the same part that precede the block
n_docs, n_ids         documents and token ids in the block
checksum              CRC-32 of ``payload``
payload               document ids (8 bytes each), null flags (1), lengths (8), coded ids
====================  ==============================================================
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from calorix.llm.idcoder import decode_ids, encode_ids
from calorix.llm.stages import with_part_base
from calorix.llm.tokens import load_definition, memo, word_tokenizer_path
from calorix.session import fresh_folder

#: A block is closed once it holds this many ids.
BLOCK_IDS = 1 << 20

BLOCKS = "part int, block int, first_id long, n_docs int, n_ids long, checksum long, payload binary"
DOCUMENTS = "doc_id long, start long, n_tokens long, ids binary, ids_crc32 long"


def pack_block(doc_ids: list[int | None], packed: list[bytes], width: str) -> tuple[int, int, int, bytes]:
    """Documents, ids, checksum and payload of one block."""
    ids = np.frombuffer(b"".join(packed), width)
    lengths = np.array([len(p) for p in packed], "<i8") // np.dtype(width).itemsize
    payload = b"".join([
        np.array([d or 0 for d in doc_ids], "<i8").tobytes(),
        np.array([d is None for d in doc_ids], np.uint8).tobytes(),
        lengths.tobytes(),
        encode_ids(ids),
    ])
    return len(doc_ids), len(ids), zlib.crc32(payload), payload


def unpack_block(n_docs: int, n_ids: int, checksum: int, payload: bytes) -> tuple[list, np.ndarray, np.ndarray]:
    """Document ids, lengths and all token ids of a block; raises ValueError if it was damaged."""
    if zlib.crc32(payload) != checksum:
        raise ValueError("a token block does not match its checksum")
    ids = np.frombuffer(payload, "<i8", n_docs).tolist()
    missing = np.frombuffer(payload, np.uint8, n_docs, 8 * n_docs)
    lengths = np.frombuffer(payload, "<i8", n_docs, 9 * n_docs)
    return [None if m else d for d, m in zip(ids, missing)], lengths, decode_ids(payload[17 * n_docs :], n_ids)


def write_token_files(docs: DataFrame, path: str, tokenizer_path: str, end_id: int = 2) -> None:
    """Write the ids of all ``docs`` (``doc_id``, ``text``) to a new folder, by ascending ``doc_id``.

    Null ids come first; rows that share an id are ordered by a hash of their texts. A null or empty
    text has its end id only. Other columns are ignored. An empty table gives files without blocks.
    """
    shared, width = load_definition(docs, tokenizer_path)
    end = np.array([end_id], width).tobytes()
    ordered = docs.select("doc_id", F.col("text").cast("binary").alias("text"), F.xxhash64("text").alias("tie"))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        block = first = held = 0
        doc_ids: list[int | None] = []
        packed: list[bytes] = []

        def close() -> pa.RecordBatch:
            nonlocal block, first, held
            n_docs, n_ids, checksum, payload = pack_block(doc_ids, packed, width)
            row = {"part": part, "block": block, "first_id": first, "n_docs": n_docs, "n_ids": n_ids,
                   "checksum": checksum, "payload": payload}
            block, first, held = block + 1, first + n_ids, 0
            doc_ids.clear()
            packed.clear()
            return pa.RecordBatch.from_pylist([row], schema=BLOCK_ARROW)

        for batch in batches:
            ids = memo(shared)
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                coded = ids.of(text.as_py() or b"") + end
                doc_ids.append(doc_id)
                packed.append(coded)
                held += len(coded)
                if held >= BLOCK_IDS * len(end):
                    yield close()
        if doc_ids:
            yield close()

    ordered = ordered.repartitionByRange("doc_id", "tie").sortWithinPartitions("doc_id", "tie")
    ordered.select("doc_id", "text").mapInArrow(encode, BLOCKS).write.option("compression", "none").parquet(path)


BLOCK_ARROW = pa.schema([
    ("part", pa.int32()), ("block", pa.int32()), ("first_id", pa.int64()), ("n_docs", pa.int32()),
    ("n_ids", pa.int64()), ("checksum", pa.int64()), ("payload", pa.binary()),
])


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """One row per stored document: its ids (unsigned 32-bit, little-endian), their number and checksum.

    ``start`` counts the ids of all documents before it in the whole file set.
    """
    blocks = with_part_base(spark.read.schema(BLOCKS).parquet(path), "part", "n_ids", "part_start")
    columns = ["n_docs", "n_ids", "checksum", "payload", (F.col("part_start") + F.col("first_id")).alias("at")]

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for n_docs, n_ids, checksum, payload, at in zip(*(batch.column(i) for i in range(5))):
                doc_ids, lengths, ids = unpack_block(n_docs.as_py(), n_ids.as_py(), checksum.as_py(), payload.as_py())
                ends = np.cumsum(lengths)
                raw = ids.astype("<u4").tobytes()
                packed = [raw[4 * (e - n) : 4 * e] for e, n in zip(ends.tolist(), lengths.tolist())]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(doc_ids, pa.int64()), pa.array(at.as_py() + ends - lengths), pa.array(lengths),
                        pa.array(packed, pa.binary()), pa.array([zlib.crc32(p) for p in packed], pa.int64()),
                    ],
                    names=["doc_id", "start", "n_tokens", "ids", "ids_crc32"],
                )

    return blocks.select(*columns).mapInArrow(decode, DOCUMENTS)


def stored_token_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the corpus's token-id files and report, from the files, where each document lies in them."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    path = fresh_folder(spark, "token-files")
    write_token_files(docs, path, word_tokenizer_path())
    return read_token_files(spark, path).drop("ids")
