"""Test sequence packing: bin selection against brute force, and token round trips."""

import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tests.llm.corpora import create_documents_df, edge_case_rows, read_sample_rows
from vaultloom.llm import queries
from vaultloom.llm.packing import Piece, SumOfSquaresPacker, pack_documents, pack_stream
from vaultloom.llm.word_encoder import WordEncoder

TOKENIZER = queries.tokenizer_file(queries.PACKING_TOKENIZER)


def expected_ids(texts):
    encodings = Tokenizer.from_file(str(TOKENIZER)).encode_batch(
        texts, add_special_tokens=False
    )
    return [np.array([*encoding.ids, 1], "<u4") for encoding in encodings]


def sequence_lengths(pieces):
    lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == lengths[piece.sequence_id] and piece.length > 0
        lengths[piece.sequence_id] += piece.length
    return list(lengths.values())


def make_pieces(sizes):
    return [
        Piece(doc_id, size, 0, np.arange(size)) for doc_id, size in enumerate(sizes)
    ]


def test_each_placement_minimizes_sum_of_squares():
    packer = SumOfSquaresPacker(12)
    for document in make_pieces(random.Random(0).choices(range(1, 13), k=500)):
        costs = {}
        for level in range(13 - document.doc_tokens):
            if level == 0 or packer.levels[level]:
                new_levels = packer.levels.copy()
                new_levels[[level, level + document.doc_tokens]] += -1, 1
                costs[level] = (new_levels[1:-1] ** 2).sum()
        best_level = max(
            level for level in costs if costs[level] == min(costs.values())
        )
        assert packer.best_level(document.doc_tokens) == best_level
        list(packer.add(document))
        assert (packer.levels**2).sum() == costs[best_level]


@pytest.mark.parametrize("fill_gaps", [False, True])
@pytest.mark.parametrize("max_open", [5, 1000])
def test_pack_stream_emits_every_token_exactly_once(fill_gaps, max_open):
    sizes = random.Random(1).choices(range(1, 150), k=400)
    sequences = list(pack_stream(make_pieces(sizes), 64, max_open, fill_gaps))
    pieces = [piece for sequence in sequences for piece in sequence]
    packed = sorted((piece.doc_id, token) for piece in pieces for token in piece.ids)
    assert packed == [
        (doc_id, n) for doc_id, size in enumerate(sizes) for n in range(size)
    ]
    assert all(piece.start == piece.ids[0] for piece in pieces)
    lengths = [sum(len(piece.ids) for piece in sequence) for sequence in sequences]
    assert max(lengths) == 64
    if not fill_gaps:
        assert len(pieces) == sum(-(-size // 64) for size in sizes)
    elif max_open > len(sizes):
        assert len(sequences) == -(-sum(sizes) // 64)


@pytest.mark.parametrize("name", [queries.PACKING_TOKENIZER, "byte_bpe_50k.json"])
def test_cached_word_encoding_matches_tokenizer(name):
    tokenizer_json = queries.tokenizer_file(name).read_text("utf-8")
    rng = random.Random(2)
    parts = [
        *"aZé İΣß漢1.,!#'\n\t\x1c\x85\xa0\u0301\u2028 ",
        "'s",
        "the",
        "<|endoftext|>",
        "</w>",
    ]
    encoder = WordEncoder(tokenizer_json, max_words=300)
    tokenizer = Tokenizer.from_str(tokenizer_json)
    for _ in range(8):
        texts = ["".join(rng.choices(parts, k=rng.randrange(25))) for _ in range(300)]
        ids, bounds = encoder.encode(pa.array(texts))
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert [
            token_ids.tolist() for token_ids in np.split(ids, bounds[1:-1])
        ] == expected


def test_packs_all_edge_case_rows(spark):
    rows = edge_case_rows()
    pieces = pack_documents(
        create_documents_df(spark, rows, "stream", "ids"), TOKENIZER, 1, 512
    ).collect()
    assert max(sequence_lengths(pieces)) == 512
    packed = Counter(
        (piece.doc_id, piece.doc_tokens, *pos_token)
        for piece in pieces
        for pos_token in enumerate(np.frombuffer(piece.ids, "<u4"), piece.start)
    )
    encoded = zip(rows, expected_ids([text or "" for _, text in rows]))
    assert packed == Counter(
        (row[0], len(ids), *pos_token)
        for row, ids in encoded
        for pos_token in enumerate(ids)
    )
    assert (
        pack_documents(create_documents_df(spark, [(None, None)]), TOKENIZER, 1)
        .first()
        .length
        == 1
    )
    assert pack_documents(create_documents_df(spark, []), TOKENIZER, 1).collect() == []


def test_sample_data_is_packed_losslessly_with_minimal_padding(spark, small_data):
    rows = read_sample_rows(small_data)
    remaining = dict(
        zip(
            (row["doc_id"] for row in rows), expected_ids([row["text"] for row in rows])
        )
    )
    pieces = queries.packed_sequences(spark, small_data).collect()
    for piece in sorted(pieces, key=lambda piece: piece.start):
        assert piece.start + len(remaining[piece.doc_id]) == piece.doc_tokens
        ids, remaining[piece.doc_id] = np.split(remaining[piece.doc_id], [piece.length])
        assert zlib.crc32(ids) == piece.ids_crc32
    assert not any(map(len, remaining.values()))
    assert sum(length != 2048 for length in sequence_lengths(pieces)) <= 1
