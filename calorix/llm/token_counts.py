"""Token counts of whole texts by batch encoding.

Workers encode batches of about the same number of bytes and return lengths only. A long text is cut
into pieces first, at single spaces between letters or digits, where a tokenizer that splits words
there gives both sides the ids they have in the whole text; so no batch grows with the longest text.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from calorix.llm.tokens import word_tokenizer_path

#: Bytes of text that are encoded at once.
BATCH_BYTES = 1 << 20
#: Longest piece of a text, in characters, unless it has no safe boundary.
PIECE_CHARS = 1 << 16
BOUNDARY = re.compile(r"(?<=\w) (?=\w)")
#: Neighbours that a tokenizer has to keep apart for its boundaries to count as safe.
SIDES = ["the", "The", "a1", "日本", "é", "x"]

COUNTS = "doc_id long, n_bytes long, n_tokens long"


class TokenCounter:
    """Token counts by a ``tokenizers`` definition (JSON) or a ``sentencepiece`` model (anything else).

    No begin, end or other special tokens are added; special strings inside a text are handled as the
    library does by default; nothing is truncated or padded.
    """

    def __init__(self, definition: bytes):
        if definition.lstrip()[:1] == b"{":
            os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core already
            from tokenizers import Tokenizer

            library = Tokenizer.from_buffer(definition)
            library.no_truncation()
            library.no_padding()
            self.lengths = lambda texts: [len(e) for e in library.encode_batch_fast(texts, add_special_tokens=False)]
            self.skip = 0
            whole = [t.content for t in library.get_added_tokens_decoder().values()]
            splits = library.pre_tokenizer is not None
        else:
            from sentencepiece import SentencePieceProcessor

            library = SentencePieceProcessor(model_proto=definition)
            self.lengths = lambda texts: [len(ids) for ids in library.encode(texts, num_threads=1)]
            # A text starts as if after a space, so the space at a boundary is left out.
            self.skip = 1
            whole = []
            splits = not any(re.search("[^▁]▁", library.id_to_piece(i)) for i in range(library.get_piece_size()))
        self.splits = splits and not any(re.search(r"^\w|\w$|\w \w", t) for t in whole) and self.keeps_apart()

    def keeps_apart(self) -> bool:
        pairs = [(a, b) for a in SIDES for b in SIDES]
        joined = self.lengths([f"{a} {b}" for a, b in pairs])
        left = self.lengths([a for a, _ in pairs])
        right = self.lengths([f" {b}"[self.skip :] for _, b in pairs])
        return joined == [m + n for m, n in zip(left, right)]

    def pieces(self, text: str, most: int = PIECE_CHARS) -> list[str]:
        """``text`` cut at the first safe boundary after every ``most`` characters."""
        out, start = [], 0
        while self.splits and len(text) - start > most and (cut := BOUNDARY.search(text, start + most)):
            out.append(text[start : cut.start()])
            start = cut.start() + self.skip
        return [*out, text[start:]]


def count_tokens(docs: DataFrame, tokenizer_path: str, batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` of every row's whole text.

    A null text counts as empty. Rows with a null or repeated id are counted like any other; other
    columns are ignored. An empty table gives an empty result.
    """
    with open(tokenizer_path, "rb") as f:
        shared = docs.sparkSession.sparkContext.broadcast({"definition": f.read()})  # the size of one vocabulary

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state = shared.value  # kept by the worker between tasks
        if "counter" not in state:
            state["counter"] = TokenCounter(state["definition"])
        counter = state["counter"]
        for batch in batches:
            sizes = np.asarray(batch.column(2))
            tokens = np.zeros(len(sizes), "i8")
            pieces: list[str] = []
            owners: list[int] = []
            held = 0

            def encode() -> None:
                np.add.at(tokens, owners, counter.lengths(pieces))
                pieces.clear()
                owners.clear()

            for row, text in enumerate(batch.column(1)):
                for piece in counter.pieces(text.as_py()):
                    pieces.append(piece)
                    owners.append(row)
                    held += len(piece.encode())
                    if held >= batch_bytes:
                        encode()
                        held = 0
            if pieces:
                encode()
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(2), pa.array(tokens)], names=["doc_id", "n_bytes", "n_tokens"]
            )

    text = F.coalesce("text", F.lit(""))
    return docs.select("doc_id", text, F.octet_length(text).cast("long")).mapInArrow(count, COUNTS)


def document_token_counts(spark: SparkSession, tables_dir: str, limit: int = 2048) -> DataFrame:
    """Token count of every document, and whether it exceeds ``limit``, a model's context."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return count_tokens(docs, word_tokenizer_path()).withColumn("over_limit", F.col("n_tokens") > limit)
