"""SentencePiece BPE encoding by a prefix table, and decoding.

BPE joins the best-scored neighbours until nothing joins. The result has a useful property: a row of
pieces is the encoding of its text exactly when every two neighbours are, on their own, the encoding
of theirs. So each prefix of a word has one possible last piece: the one that ends there, starts
where another prefix ends, and is compatible with that prefix's last piece. An automaton over the
vocabulary finds the pieces that end at each position, one table entry is kept per prefix, and the
pieces are read off from the end of the word backwards.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from itertools import chain

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SPACE = "▁"

#: Distinct words remembered per Python worker (about 300 bytes each); the memo starts anew beyond it.
MEMO_WORDS = 700_000


class Vocabulary:
    """Normal pieces of a SentencePiece BPE model with their scores, and the ids of its byte pieces."""

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor

        self.processor = SentencePieceProcessor(model_proto=model)
        size = self.processor.get_piece_size()
        self.ids: dict[str, int] = {}
        self.scores: dict[str, float] = {}
        self.bytes: list[int] = [self.processor.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        for i in range(size):
            special = (self.processor.is_byte(i) or self.processor.is_control(i) or self.processor.is_unknown(i)
                       or self.processor.is_unused(i))
            if not special:
                piece = self.processor.id_to_piece(i)
                self.ids[piece] = i
                self.scores[piece] = self.processor.get_score(i)
        if any(SPACE in p.lstrip(SPACE) for p in self.ids) or not all(map(self.processor.is_byte, self.bytes)):
            raise ValueError("the model must split at white space and fall back to bytes")
        self.alone = "".join(c for c in "\n\t\r" if not any(c in p for p in self.ids))

    def merge(self, text: str) -> list[str]:
        """BPE by its definition: join the best-scored neighbours, the leftmost of equals, until none join."""
        parts = list(text)
        while len(parts) > 1:
            joins = [(-self.scores[a + b], i) for i, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in self.scores]
            if not joins:
                break
            at = min(joins)[1]
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return parts


class PrefixTable(dict):
    """Piece ids of words (runs of text that no piece crosses), filled on first use."""

    def __init__(self, model: bytes):
        import ahocorasick

        super().__init__()
        self.vocabulary = Vocabulary(model)
        self.matcher = ahocorasick.Automaton()
        for piece in self.vocabulary.ids:
            if len(piece) > 1 and self.vocabulary.merge(piece) == [piece]:
                self.matcher.add_word(piece, piece)
        self.matcher.make_automaton()
        self.compatible: dict[tuple[str, str], bool] = {}
        alone = re.escape(self.vocabulary.alone)
        self.words = re.compile(f"{SPACE}+[^{SPACE}{alone}]*|[^{SPACE}{alone}]+" + (f"|[{alone}]" if alone else ""))

    def fits(self, left: str, right: str) -> bool:
        known = self.compatible.get((left, right))
        if known is None:
            known = self.compatible[left, right] = self.vocabulary.merge(left + right) == [left, right]
        return known

    def split(self, word: str) -> list[str]:
        """The word's pieces. ``last[i]`` is the last piece of its first ``i`` characters."""
        last: list[str | None] = [None] * (len(word) + 1)
        done = 0
        for end, piece in self.matcher.iter(word) if self.matcher.kind else ():
            while done < end:
                self.close(word, last, done)
                done += 1
            start = end + 1 - len(piece)
            if last[end + 1] is None and (not start or self.fits(last[start], piece)):
                last[end + 1] = piece
        while done < len(word):
            self.close(word, last, done)
            done += 1
        pieces, at = [], len(word)
        while at:
            pieces.append(last[at])
            at -= len(last[at])
        return pieces[::-1]

    @staticmethod
    def close(word: str, last: list[str | None], at: int) -> None:
        """A prefix that no longer piece ends has its last character as last piece."""
        if last[at + 1] is None:
            last[at + 1] = word[at]

    def __missing__(self, word: str) -> tuple[int, ...]:
        ids: list[int] = []
        for piece in self.split(word):
            known = self.vocabulary.ids.get(piece)
            ids += [known] if known is not None else [self.vocabulary.bytes[b] for b in piece.encode()]
        self[word] = found = tuple(ids)
        return found

    def forget(self) -> None:
        """Drop what was remembered about words, so that a long-running worker does not grow."""
        self.clear()
        self.compatible.clear()

    def encode(self, text: str) -> list[int]:
        if not text:
            return []
        marked = SPACE + text.replace(" ", SPACE)
        return list(chain.from_iterable(map(self.__getitem__, self.words.findall(marked))))


def piece_model_path(folder: str | None = None) -> str:
    """The SentencePiece model in ``folder`` (default: the folder named by TOKENIZER_DIR)."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def encode_and_decode(docs: DataFrame, model_path: str) -> DataFrame:
    """``doc_id``, the piece ids of the whole text with an end id, and the text decoded from them.

    A null text counts as empty: its only id is the end id and it decodes to "". Rows are handled one
    by one, so repeated rows and null ids stay as they are; other columns are ignored.
    """
    with open(model_path, "rb") as f:
        shared = docs.sparkSession.sparkContext.broadcast({"model": f.read()})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state = shared.value
        if "table" not in state:
            state["table"] = PrefixTable(state["model"])
        table = state["table"]
        processor = table.vocabulary.processor
        end = processor.eos_id()
        for batch in batches:
            if len(table) > MEMO_WORDS:
                table.forget()
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                ids = [[*table.encode(text or ""), end] for text in part.column(1).to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(ids, pa.list_(pa.int32())), pa.array(map(processor.decode, ids), pa.string())],
                    names=["doc_id", "ids", "decoded"],
                )

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, ids array<int>, decoded string")


def piece_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number and digest of every document's piece ids, and digest of the text decoded from them."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return encode_and_decode(docs, piece_model_path()).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", " ").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )
