import functools
import json
import random
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models, pre_tokenizers

from cinelake.llm import reports
from cinelake.llm.packing import (
    TournamentTree,
    assemble_sequences,
    pack_pieces,
    pack_documents,
)
from cinelake.llm.tables import resolve_tokenizer_path
from cinelake.llm.token_counts import DEFAULT_TOKENIZER, ChunkedEncoder, load_encoder
from tests.llm.support import EDGE_CASE_TEXTS, documents, prose, read_table_column
from tests.support import collect_sorted

EDGE_CASE_FRAGMENTS = [
    " ",
    "\n",
    "\r\n",
    "\t",
    "\xa0",
    "\x85",
    "\N{IDEOGRAPHIC SPACE}",
    "'s",
    "'",
    "Σ",
    "the",
]
EDGE_CASE_FRAGMENTS += [
    "<|endoftext|>",
    "<|startoftext|>",
    "<|ENDOFTEXT|>",
    "\N{COMBINING TILDE}",
]
EDGE_CASE_FRAGMENTS += ["12", ",", "."]


@functools.cache
def library(file):
    return Tokenizer.from_file(resolve_tokenizer_path(file))


def reference_token_ids(texts, file=DEFAULT_TOKENIZER):
    return [
        library(file).encode(text or "", add_special_tokens=False).ids for text in texts
    ]


@pytest.fixture(scope="module")
def texts(small_lake):
    special_texts = [
        "a<|endoftext|>b <|startoftext|>",
        "x" * 50_000,
        " ".join(prose(1, 5000)),
    ]
    boundary_length_texts = ["the " * 4095, "the " * 4096]
    return [
        *read_table_column(small_lake, "documents", "text"),
        *EDGE_CASE_TEXTS,
        *special_texts,
        *boundary_length_texts,
    ]


@pytest.mark.parametrize("file", [DEFAULT_TOKENIZER, "byte_bpe_50k.json"])
@settings(max_examples=150, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=4)).map(
            "".join
        ),
        min_size=1,
    )
)
def test_token_ids_match_reference_tokenizer(file, texts):
    ids, offsets = load_encoder(resolve_tokenizer_path(file)).encode(
        pa.array(texts, pa.string())
    )
    assert [
        part.tolist() for part in np.split(ids, offsets[1:-1])
    ] == reference_token_ids(texts, file)


@pytest.mark.parametrize("file", [DEFAULT_TOKENIZER, "byte_bpe_50k.json"])
def test_token_ids_match_reference_tokenizer_for_unicode_words(file):
    rng = random.Random(1)
    letters = [
        char
        for char in map(chr, [*range(0x3200), 0xAC00, 0xF900, 0x1D400])
        if char.isalpha()
    ]
    words = [
        rng.choices(letters[i : i + 90] + ["a"] * 9, k=4) for i in range(len(letters))
    ]
    words += [
        rng.choices("abA", k=length) for length in range(1, 40) for _ in range(20)
    ]
    text = " ".join(map("".join, words))
    ids, _ = load_encoder(resolve_tokenizer_path(file)).encode(pa.array([text]))
    assert [ids.tolist()] == reference_token_ids([text], file)


def test_whole_token_fast_path_excludes_tokens_unreachable_by_bpe_merges():
    vocabulary = {"a": 0, "b": 1, "c": 2, "ab": 3, "bc": 4, "abc": 5}
    tokenizer = Tokenizer(models.BPE(vocabulary, [("a", "b"), ("b", "c"), ("a", "bc")]))
    tokenizer.pre_tokenizer = pre_tokenizers.Whitespace()
    encoder = ChunkedEncoder(tokenizer.to_str())
    assert encoder.whole_tokens.keys() == vocabulary.keys() - {"abc"}
    assert encoder.encode(pa.array(["abc bc"]))[0].tolist() == [3, 2, 4]

    with pytest.raises(ValueError, match="white space"):
        ChunkedEncoder(
            json.dumps(json.loads(tokenizer.to_str()) | {"pre_tokenizer": None})
        )


def test_token_counts_report_matches_reference_tokenizer(spark, texts):
    result = reports.token_counts(spark, {"documents": documents(spark, texts)})
    assert sorted(result.collect()) == [
        (doc_id, len((text or "").encode()), len(ids), len(ids) > 2048)
        for doc_id, (text, ids) in enumerate(zip(texts, reference_token_ids(texts)))
    ]


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 20), min_size=1))
def test_tournament_tree_selects_first_fit_bin(sizes):
    tree = TournamentTree(len(sizes), 20)
    bin_loads = [0] * len(sizes)
    for size in sizes:
        expected_bin = next(i for i, load in enumerate(bin_loads) if load + size <= 20)
        assert tree.place(size) == (expected_bin, bin_loads[expected_bin])
        bin_loads[expected_bin] += size


def test_packing_covers_each_token_once_and_nearly_fills_sequences(spark, texts):
    pieces = reports.sequence_packing(
        spark, {"documents": documents(spark, texts)}
    ).collect()
    ids = [[*token_ids, 2] for token_ids in reference_token_ids(texts)]
    doc_offsets = defaultdict(int)
    sequence_lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.start):
        token_ids = np.array(ids[piece.doc_id][piece.start :][: piece.length], "<u4")
        assert (piece.start, piece.length) == (
            doc_offsets[piece.doc_id],
            len(token_ids),
        )
        assert (piece.ids_crc32, piece.doc_tokens) == (
            zlib.crc32(token_ids),
            len(ids[piece.doc_id]),
        )
        doc_offsets[piece.doc_id] += piece.length
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    assert doc_offsets == dict(enumerate(map(len, ids)))
    assert (
        max(sequence_lengths.values()) == 4096
        and len(sequence_lengths) <= sum(sequence_lengths.values()) // 4096 + 2
    )


def test_grouped_packing_is_independent_of_partitioning(spark):
    rng = random.Random(5)
    rows = [(doc_id, 0, rng.randint(1, 60)) for doc_id in range(3000)]
    pieces = spark.createDataFrame(rows, "doc_id bigint, start bigint, length bigint")
    packed = collect_sorted(pack_pieces(pieces, 10, 128))
    assert packed == collect_sorted(pack_pieces(pieces.repartition(3), 10, 128))
    assert packed != collect_sorted(pack_pieces(pieces, 10, 128, seed=1))
    assert 128 * len({row[3] for row in packed}) < 1.02 * sum(row[2] for row in rows)


def test_pieces_of_hot_doc_id_are_distributed_across_groups(spark):
    docs = spark.range(9000, numPartitions=6).selectExpr("7L AS doc_id", "'' AS text")
    sizes = (
        pack_documents(docs, capacity=9000, group_size=10)
        .groupBy("sequence_id")
        .count()
    )
    assert [row["count"] for row in sizes.collect()] == [1500] * 6


def test_assembled_sequences_are_padded_unless_length_is_power_of_two(spark):
    texts = ["a b c d e f g h i j k", "l m n o p"]
    first, second = ([*ids, 2] for ids in reference_token_ids(texts))
    packed = pack_documents(documents(spark, texts), capacity=8)
    sequences = sorted(assemble_sequences(packed, pad_id=9, capacity=8).collect())
    unpacked = [np.frombuffer(row.ids, "<u4").tolist() for row in sequences]
    assert unpacked == [first[:8], [*second, 9, 9], first[8:]]
    assert [(row.doc_ids, row.lengths) for row in sequences] == [
        ([0], [8]),
        ([1], [6]),
        ([0], [4]),
    ]
