"""Token ids of whole texts with a tokenizers definition file."""

from __future__ import annotations

import os
from array import array
from collections.abc import Callable, Iterator
from string import punctuation

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Distinct chunks remembered per Python worker (about 250 bytes each); the memo starts anew beyond it.
MEMO_CHUNKS = 900_000

#: Letters of one code point in every normal form used here, with a lower case of one letter: ASCII and Latin-1.
LETTERS = [c for c in map(chr, range(256)) if c.isalpha()]


class ChunkIds(dict):
    """Ids of text chunks as packed little-endian integers, encoded on first use.

    A tokenizer that drops white space gives a text the ids of its chunks between ASCII white space,
    one after the other. Corpora repeat their words, so each is encoded once per worker process.
    """

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        super().__init__()
        self.tokenizer = Tokenizer.from_str(definition)
        self.dtype = id_type(self.tokenizer.get_vocab_size())
        whole, parts = self.encode("Ab, c\n\td"), [self.encode(x) for x in ("Ab,", "c", "d")]
        self.by_chunk = whole == b"".join(parts)
        self.model = self.tokenizer.model
        split = self.tokenizer.pre_tokenizer
        self.spelling = {ord(c): split.pre_tokenize_str(c)[0][0] for c in LETTERS} if split else {}
        self.by_word = self.encode("Été.#") == self.of_letters("été") + self.encode(".#")

    def packed(self, ids: list[int]) -> bytes:
        return array("H" if self.dtype == "<u2" else "I", ids).tobytes()

    def encode(self, text: str) -> bytes:
        return self.packed(self.tokenizer.encode(text, add_special_tokens=False).ids)

    def of_letters(self, word: str) -> bytes:
        """Ids of lower-case letters of :data:`LETTERS`, which are neither normalized nor split further."""
        spelt = word if word.isascii() else word.translate(self.spelling)
        return self.packed([token.id for token in self.model.tokenize(spelt)])

    def __missing__(self, chunk: bytes) -> bytes:
        text = chunk.decode()
        word = text.rstrip(punctuation)
        if not self.by_word or not word.isalpha() or max(word) > LETTERS[-1]:
            ids = self.encode(text)
        elif len(word) < len(text) or not word.islower():
            # Letters and the marks after them are split anyway, and case is dropped.
            ids = self[word.lower().encode()] + (self[text[len(word) :].encode()] if len(word) < len(text) else b"")
        else:
            ids = self.of_letters(word)
        self[chunk] = ids
        return ids

    def of(self, text: bytes) -> bytes:
        if not self.by_chunk:
            return self.encode(text.decode())
        return b"".join(map(self.__getitem__, text.split()))


def id_type(vocabulary: int) -> str:
    """Narrowest little-endian type for ids of a vocabulary of this size."""
    return "<u2" if vocabulary <= 1 << 16 else "<u4"


def word_tokenizer_path(folder: str | None = None) -> str:
    """The word-level BPE definition in ``folder`` (default: the folder named by TOKENIZER_DIR)."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def load_definition(df: DataFrame, path: str) -> tuple[object, str]:
    """Broadcast a tokenizer definition (its size is that of one vocabulary) and give its id type.

    Python workers keep a broadcast value between tasks, and the memo of chunks with it.
    """
    from tokenizers import Tokenizer

    with open(path, encoding="utf-8") as f:
        definition = f.read()
    width = id_type(Tokenizer.from_str(definition).get_vocab_size())
    return df.sparkSession.sparkContext.broadcast({"definition": definition}), width


def memo(shared) -> ChunkIds:
    """This worker's chunk memo."""
    state = shared.value
    if "ids" not in state:
        state["ids"] = ChunkIds(state["definition"])
    if len(state["ids"]) > MEMO_CHUNKS:
        state["ids"].clear()
    return state["ids"]


def with_token_ids(
    df: DataFrame, text: str, path: str, end_id: int, out: str = "ids",
    more: str = "", measure: Callable[[list[np.ndarray]], list[pa.Array]] | None = None,
) -> tuple[DataFrame, str]:
    """Replace the column ``text`` by ``out``, the packed ids of the whole text and ``end_id``.

    A null text counts as empty. ``measure`` computes further columns, declared in ``more``, from the ids of
    some texts, in the same worker process. The memo of chunks is emptied after each task: idle workers live on
    during later steps, which need the memory. Returns the frame and the NumPy type of the packed ids.
    """
    shared, width = load_definition(df, path)
    rest = [c for c in df.columns if c != text]
    end = np.array([end_id], dtype=width).tobytes()
    further = T.StructType.fromDDL(more) if more else T.StructType()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            ids = memo(shared)
            coded = [ids.of(t or b"") + end for t in batch.column(len(rest)).to_pylist()]
            extra = measure([np.frombuffer(c, width) for c in coded]) if measure else []
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(i) for i in range(len(rest))), pa.array(coded, pa.binary()), *extra],
                names=[*rest, out, *further.names],
            )
        memo(shared).clear()

    schema = T.StructType([*df.select(*rest, F.col(text).cast("binary").alias(out)).schema, *further])
    return df.select(*rest, F.col(text).cast("binary").alias(text)).mapInArrow(encode, schema), width
