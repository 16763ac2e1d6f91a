import math
import os
import zlib
from functools import cache
from itertools import accumulate, groupby

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from shoal.errors import DataError
from shoal.llm import queries, tokens
from shoal.llm.bin_patterns import (
    best_fit_decreasing,
    pack_histogram,
    reduce_by_dominance,
)
from shoal.llm.packing import assemble_sequences, pack_pieces
from shoal.llm.tokens import Encoder, token_pieces
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    make_rng,
    random_text,
    stored,
    with_conflicting_columns,
)
from tests.support.tables import assert_result_equal

EDGE_CASE_TEXTS = [
    "",
    " \n",
    "IT'S 12,5 ΟΔΟΣ e \u0301e İ",
    "a<|endoftext|>b",
    "中文\xa0😀\x1c\0x\vy",
    "it 's",
]


def tokenizer_file(name=queries.TOKENIZER_FILE):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def optimal_bin_count(lengths, capacity):
    @cache
    def search(num_packed, residuals):
        if num_packed == len(lengths):
            return len(residuals)
        choices = [
            (*residuals[:i], residual - lengths[num_packed], *residuals[i + 1 :])
            for i, residual in enumerate((*residuals, capacity))
        ]
        return min(
            search(num_packed + 1, tuple(sorted(choice)))
            for choice in choices
            if min(choice) >= 0
        )

    return search(0, ())


def bin_loads(patterns):
    return sorted(
        sum(map(math.prod, pattern.contents))
        for pattern in patterns
        for _ in range(pattern.bins)
    )


def assert_contiguous(pieces, capacity):
    ordered = sorted(
        (piece["sequence_id"], piece["offset"], piece["length"]) for piece in pieces
    )
    for _, sequence in groupby(ordered, lambda piece: piece[0]):
        _, offsets, lengths = zip(*sequence, strict=True)
        assert (
            list(offsets) == [0, *accumulate(lengths[:-1])] and sum(lengths) <= capacity
        )


@settings(max_examples=400)
@given(st.lists(st.integers(5, 30), max_size=9))
def test_dominance_reduction_preserves_optimal_bin_count(lengths):
    fixed_patterns, counts = reduce_by_dominance(
        np.bincount(np.array(lengths, int), minlength=31)
    )
    assert len(bin_loads(fixed_patterns)) + optimal_bin_count(
        np.repeat(np.arange(31), counts).tolist(), 30
    ) == optimal_bin_count(lengths, 30)


@given(st.lists(st.integers(1, 20), max_size=60))
def test_histogram_packing_matches_per_item_best_fit(lengths):
    bins = []
    for length in sorted(lengths, reverse=True):
        best_fit_load = max((load for load in bins if load + length <= 20), default=0)
        if best_fit_load:
            bins.remove(best_fit_load)
        bins.append(best_fit_load + length)
    assert bin_loads(
        best_fit_decreasing(np.bincount(np.array(lengths, int), minlength=21))
    ) == sorted(bins)


def test_pattern_count_is_bounded_for_billions_of_pieces():
    counts = make_rng().integers(0, 10**7, 2049) * (np.arange(2049) > 0)
    patterns = pack_histogram(counts)
    packed_counts = np.zeros_like(counts)
    for pattern in patterns:
        for length, count_per_bin in pattern.contents:
            packed_counts[length] += count_per_bin * pattern.bins
    assert (
        len(patterns) < 3 * 2048
        and reduce_by_dominance(counts)[0]
        and (packed_counts == counts).all()
    )


@pytest.mark.parametrize(
    ("name", "by_word"), [(queries.TOKENIZER_FILE, True), ("byte_bpe_50k.json", False)]
)
def test_encoder_matches_tokenizer_on_cache_overflow(name, by_word, monkeypatch):
    monkeypatch.setattr(tokens, "CACHE_BYTES", 1000)
    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    encoder = Encoder(tokenizer.to_str())
    assert encoder.by_word == by_word
    for seed in range(3):
        texts = [*EDGE_CASE_TEXTS, random_text(make_rng(seed), 200)]
        ids, offsets = encoder.encode(pa.array(texts))
        expected_ids = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert [
            chunk.tolist() for chunk in np.split(ids, offsets[1:-1])
        ] == expected_ids


def test_query_packs_each_token_once_with_near_optimal_sequence_count(spark, folder):
    tokenizer = Tokenizer.from_file(tokenizer_file())
    expected_rows = []
    for doc in stored(folder, "documents").to_pylist():
        ids = np.array(
            [*tokenizer.encode(doc["text"] or "", add_special_tokens=False).ids, 0],
            "<u4",
        )
        for piece_index, chunk in enumerate(np.split(ids, range(2048, len(ids), 2048))):
            expected_rows.append(
                (
                    doc["doc_id"],
                    piece_index,
                    piece_index * 2048,
                    len(chunk),
                    zlib.crc32(chunk),
                )
            )
    actual = queries.packed_pieces(spark, folder).toArrow()
    assert_result_equal(actual.drop_columns(["sequence_id", "offset"]), expected_rows)
    assert_contiguous(actual.to_pylist(), 2048)
    assert (
        len(actual["sequence_id"].unique())
        <= 1.01 * sum(piece[3] for piece in expected_rows) / 2048 + 1
    )


def test_edge_case_rows_round_trip_through_sequences(spark, spread_out):
    texts = [None, *EDGE_CASE_TEXTS, random_text(make_rng(), 3000)]
    rows = [(doc_id, text, None, None) for doc_id, text in enumerate(texts)] + [
        (None, "the same", "", "")
    ] * 90
    docs = with_conflicting_columns(spark.createDataFrame(rows, DOCUMENT_SCHEMA))
    pieces = with_conflicting_columns(
        token_pieces(docs, tokenizer_file(), max_tokens=32)
    ).selectExpr("*", "'old' AS offset")
    packed = pack_pieces(pieces, 32)
    packed_rows = packed.orderBy("piece").collect()
    assert_contiguous(packed_rows, 32)
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4")
        for row in assemble_sequences(packed).collect()
    }
    actual_ids = {}
    tokenizer = Tokenizer.from_file(tokenizer_file())
    for piece in packed_rows:
        actual_ids.setdefault(piece.doc_id, []).extend(
            sequences[piece.sequence_id][piece.offset :][: piece.length]
        )
    expected_ids = {
        doc_id: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for doc_id, text, *_ in rows
    }
    assert actual_ids == {**expected_ids, None: expected_ids[None] * 90}
    assert_result_equal(queries.packing_manifest(docs.limit(0)), [])


def test_rejects_invalid_piece_lengths(spark):
    with pytest.raises(DataError, match="3 pieces"):
        pack_pieces(
            spark.createDataFrame([(None,), (0,), (8,), (9,)], "length long"),
            8,
            keys=[],
        )


def test_phases_are_packed_separately_and_in_order(spark, spread_out):
    pieces = spark.range(400).selectExpr(
        "id", "1 + id % 9 AS length", "nullif(id % 4, 0) AS phase"
    )
    packed_rows = pack_pieces(pieces, 10, ["id"], "phase").collect()
    assert_contiguous(packed_rows, 10)
    sequence_ids, phases = zip(
        *sorted({(piece.sequence_id, piece.phase or 0) for piece in packed_rows}),
        strict=True
    )
    assert (
        len(packed_rows) == 400
        and sequence_ids == tuple(range(len(sequence_ids)))
        and list(phases) == sorted(phases)
    )
