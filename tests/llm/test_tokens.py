"""Packing, token files and SentencePiece encoding against the tokenizer libraries."""

import gc
import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer
from odd_rows import no_docs, odd_docs  # fixtures

from calorix.llm.idcoder import decode_ids, encode_ids
from calorix.llm.packing import hilbert_position, pack_documents, sequence_tokens
from calorix.llm.pieces import PrefixTable, encode_and_decode, piece_model_path
from calorix.llm.token_files import pack_block, read_token_files, unpack_block, write_token_files
from calorix.llm.token_counts import TokenCounter, count_tokens
from calorix.llm.tokens import ChunkIds, with_token_ids, word_tokenizer_path


def expected_ids(docs):
    tokenizer = Tokenizer.from_file(word_tokenizer_path())
    return sorted(
        (str(r.doc_id), np.array([*tokenizer.encode(r.text or "", add_special_tokens=False).ids, 2], "<u4").tobytes())
        for r in docs.collect()
    )


def test_remembered_chunks_equal_the_library():
    with open(word_tokenizer_path(), encoding="utf-8") as f:
        ids = ChunkIds(f.read())
    pick = random.Random(5)
    parts = ["the", "THE", "Straße", "ÀÉ", "ñ", "ª", "µ", "÷", "İ", "Σς", "e\u0301", "日本", "7", "42", "'s", "'", ".", "**",
             "<|endoftext|>", "<|", "|>", "-", " ", "\n", "\u00a0", "\x1c", "x", "Y"]
    texts = ["".join(pick.choice(parts) for _ in range(pick.randint(0, 9))) for _ in range(4000)]
    assert ids.by_chunk and ids.by_word
    for text in texts:
        assert ids.of(text.encode()) == ids.packed(ids.tokenizer.encode(text, add_special_tokens=False).ids), text


def test_hilbert_curve_visits_every_cell_by_single_steps():
    cells = np.stack(np.meshgrid(*[np.arange(8)] * 3), axis=-1).reshape(-1, 3)
    order = np.argsort(hilbert_position(cells, 3))
    assert (np.abs(np.diff(cells[order], axis=0)).sum(axis=1) == 1).all()


def test_packing_keeps_every_id_once_and_leaves_no_gap(odd_docs):
    pieces = pack_documents(odd_docs, word_tokenizer_path(), length=64).collect()
    by_sequence, texts = defaultdict(list), defaultdict(list)
    for p in pieces:
        assert zlib.crc32(p.ids) == p.ids_crc32 and len(p.ids) == 4 * p.length
        by_sequence[p.sequence_id].append((p.offset, p.length))
        texts[p.doc_id, p.sequence_id * 64 + p.offset - p.start].append((p.start, bytes(p.ids)))
    for number, parts in by_sequence.items():
        ends = np.cumsum([0] + [n for _, n in sorted(parts)])
        assert [o for o, _ in sorted(parts)] == ends[:-1].tolist()
        assert ends[-1] == 64 or number == max(by_sequence)
    joined = sorted((str(doc_id), b"".join(ids for _, ids in sorted(parts))) for (doc_id, _), parts in texts.items())
    assert joined == expected_ids(odd_docs)


def test_sequences_join_their_pieces(odd_docs, no_docs):
    sequences = sequence_tokens(pack_documents(odd_docs, word_tokenizer_path(), length=64)).collect()
    assert all(len(s.ids) == 4 * s.n_tokens <= 256 for s in sequences)
    assert pack_documents(no_docs, word_tokenizer_path()).count() == 0


@pytest.mark.parametrize("size", [0, 1, 63, 64, 1000, 20011])
def test_coded_ids_come_back(size):
    rng = np.random.default_rng(size)
    for ids in (np.zeros(size), rng.integers(0, 49408, size), rng.zipf(1.3, size) % 60000, np.arange(size) % 50):
        ids = ids.astype("<u4")
        assert (decode_ids(encode_ids(ids), size) == ids).all()


def test_a_damaged_block_is_noticed():
    n_docs, n_ids, checksum, payload = pack_block([7, None], [b"\1\0\2\0", b"\2\0"], "<u2")
    doc_ids, lengths, ids = unpack_block(n_docs, n_ids, checksum, payload)
    assert doc_ids == [7, None] and lengths.tolist() == [2, 1] and ids.tolist() == [1, 2, 2]
    with pytest.raises(ValueError):
        unpack_block(n_docs, n_ids, checksum, payload[:-1] + bytes([payload[-1] ^ 1]))


def test_token_files_hold_all_documents_in_order(spark, odd_docs, no_docs, workdir):
    write_token_files(odd_docs, f"{workdir}/ids", word_tokenizer_path())
    rows = sorted(read_token_files(spark, f"{workdir}/ids").collect(), key=lambda r: r.start)
    assert sorted((str(r.doc_id), bytes(r.ids)) for r in rows) == expected_ids(odd_docs)
    assert [r.start for r in rows] == np.cumsum([0] + [r.n_tokens for r in rows])[:-1].tolist()
    ids = [-1 if r.doc_id is None else r.doc_id for r in rows]
    assert ids == sorted(ids)
    write_token_files(no_docs, f"{workdir}/none", word_tokenizer_path())
    assert read_token_files(spark, f"{workdir}/none").count() == 0


def test_prefix_table_equals_the_library():
    with open(piece_model_path(), "rb") as f:
        table = PrefixTable(f.read())
    library = SentencePieceProcessor(model_file=piece_model_path())
    pick = random.Random(3)
    letters = "abcdefgh the in er ▁ \n.,-_=+(){}[]<>/\\0123456789éüß中文字 \tTHERION"
    pieces = list(table.vocabulary.ids)
    texts = ["".join(pick.choice(letters) for _ in range(pick.randint(0, 80))) for _ in range(1500)]
    texts += ["".join(pick.choice(pieces) for _ in range(pick.randint(1, 12))) for _ in range(1500)]
    assert [table.encode(t) for t in texts] == library.encode(texts)


def test_encoding_and_decoding_odd_rows(odd_docs, no_docs):
    library = SentencePieceProcessor(model_file=piece_model_path())
    got = sorted((str(r.doc_id), r.ids, r.decoded) for r in encode_and_decode(odd_docs, piece_model_path()).collect())
    texts = [(str(r.doc_id), library.encode(r.text or "") + [2]) for r in odd_docs.collect()]
    assert got == sorted((i, ids, library.decode(ids)) for i, ids in texts)
    assert encode_and_decode(no_docs, piece_model_path()).count() == 0


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json", "piece_bpe_32k.model"])
def test_token_counts_equal_the_library(spark, odd_docs, no_docs, name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    if name.endswith(".json"):
        library = Tokenizer.from_file(path)
        count = lambda text: len(library.encode(text, add_special_tokens=False).ids)
    else:
        library = SentencePieceProcessor(model_file=path)
        count = lambda text: len(library.encode(text))
    got = sorted((str(r.doc_id), r.n_bytes, r.n_tokens) for r in count_tokens(odd_docs, path, batch_bytes=500).collect())
    texts = [(str(r.doc_id), r.text or "") for r in odd_docs.collect()]
    assert got == sorted((i, len(t.encode()), count(t)) for i, t in texts)
    assert count_tokens(no_docs, path).count() == 0
    with open(path, "rb") as f:
        counter = TokenCounter(f.read())
    assert counter.splits and len(counter.pieces("some words and more of them", 5)) == 3
    pick = random.Random(1)
    parts = ["the", "THE", " ", " ", " ", "  ", "\n", "é", "́", "日本", "7", "42", "'s", ".", "<|endoftext|>", " ", "Σ"]
    for _ in range(500):
        text = "".join(pick.choice(parts) for _ in range(pick.randint(0, 60)))
        pieces = counter.pieces(text, 5)
        assert sum(counter.lengths(pieces)) == count(text), text


def test_a_block_of_very_many_different_ids_comes_back():
    ids = np.random.default_rng(0).permutation(300_000).astype("<u4")
    assert (decode_ids(encode_ids(ids), len(ids)) == ids).all()


def test_a_full_memo_is_dropped_whole():
    with open(piece_model_path(), "rb") as f:
        table = PrefixTable(f.read())
    before = table.encode("some words to remember")
    assert table and table.compatible
    table.forget()
    assert not table and not table.compatible and table.encode("some words to remember") == before


def test_idle_workers_keep_no_chunks(spark):
    docs = spark.range(40).selectExpr("id AS doc_id", "concat('word', id, ' and more') AS text")
    coded, _ = with_token_ids(
        docs, "text", word_tokenizer_path(), 2, more="n long", measure=lambda ids: [pa.array([len(i) for i in ids], pa.int64())]
    )
    assert all(r.n == len(r.ids) // 2 for r in coded.collect())

    def kept(batches):
        for _ in batches:
            sizes = [len(x) for x in gc.get_objects() if type(x).__name__ == "ChunkIds"]
            yield pa.RecordBatch.from_arrays([pa.array([sum(sizes)], pa.int64())], names=["kept"])

    assert {r.kept for r in spark.range(40).mapInArrow(kept, "kept long").collect()} == {0}
