import os
import random
import zlib
from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from lendscope.llm import queries
from lendscope.llm.bin_plans import best_fit_decreasing, plan_bins, reduce_by_dominance
from lendscope.llm.packing import (
    assemble_sequences,
    tokenize_and_split,
    pack_pieces,
    packing_manifest,
)
from lendscope.llm.settings import tokenizer_file
from lendscope.llm.tokens import Encoder
from tests.llm.corpora import edge_case_rows, table, drop_null_ids
from tests.support import to_records, read_table_rows

PIECE_COLUMNS = ("doc_id", "piece", "start", "length", "ids_crc32")


@cache
def fewest_bins(items, capacity, rooms=()):
    if not items:
        return len(rooms)
    options = [(*rooms, capacity - items[0])]
    options += [
        (*rooms[:i], residual - items[0], *rooms[i + 1 :])
        for i, residual in enumerate(rooms)
    ]
    return min(
        fewest_bins(items[1:], capacity, tuple(sorted(o)))
        for o in options
        if min(o) >= 0
    )


def expand_bins(plan):
    bins = (
        ([size for size, count in pattern for _ in range(count)], num_bins)
        for pattern, num_bins in plan
    )
    return [items for items, num_bins in bins for _ in range(num_bins)]


def reference_pieces(rows, capacity):
    tokenizer = Tokenizer.from_file(tokenizer_file())
    pieces = Counter()
    for doc_id, text in drop_null_ids(rows):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for piece, start in enumerate(range(0, len(ids), capacity)):
            piece_tokens = np.array(ids[start : start + capacity], "<u4")
            pieces[
                doc_id, piece, start, len(piece_tokens), zlib.crc32(piece_tokens)
            ] += 1
    return pieces


def assert_valid_packing(result, rows, capacity):
    """Assert that pieces match the reference and sequences have no gaps; return the fill ratio."""
    packed = to_records(result)
    seq_lengths = defaultdict(int)
    assert Counter(tuple(row[name] for name in PIECE_COLUMNS) for row in packed) == (
        reference_pieces(rows, capacity)
    )
    for row in sorted(packed, key=lambda row: row["offset"]):
        assert (
            row["offset"] == seq_lengths[row["sequence_id"]] <= capacity - row["length"]
        )
        seq_lengths[row["sequence_id"]] += row["length"]
    return sum(seq_lengths.values()) / max(1, capacity * len(seq_lengths))


def test_dominance_reduction_preserves_optimal_bin_count():
    rng, fixed_sizes = random.Random(0), Counter()
    for _ in range(1500):
        items = sorted(
            (rng.randint(3, 16) for _ in range(rng.randrange(10))), reverse=True
        )
        fixed, remaining = reduce_by_dominance(Counter(items), 20)
        unassigned, bins = tuple(Counter(remaining).elements()), expand_bins(fixed)
        assert (
            sorted(
                [*unassigned, *(size for bin_items in bins for size in bin_items)],
                reverse=True,
            )
            == items
        )
        assert all(sum(bin_items) <= 20 for bin_items in bins)
        assert len(bins) + fewest_bins(unassigned, 20) == fewest_bins(tuple(items), 20)
        fixed_sizes.update(map(len, bins))
    assert set(fixed_sizes) == {1, 2, 3}


def test_histogram_best_fit_matches_per_item_best_fit():
    rng = random.Random(1)
    for _ in range(300):
        items, loads = [rng.randint(1, 30) for _ in range(rng.randrange(120))], []
        for size in sorted(items, reverse=True):
            best_load = max((load for load in loads if load + size <= 30), default=0)
            if best_load:
                loads.remove(best_load)
            loads.append(best_load + size)
        assert sorted(
            map(sum, expand_bins(best_fit_decreasing(Counter(items), 30)))
        ) == sorted(loads)


def test_plan_stays_compact_for_a_trillion_pieces():
    rng = random.Random(2)
    histogram = {size: rng.randrange(10**9) for size in range(1, 2049)}
    plan = plan_bins(histogram, 2048)
    packed_counts = Counter()
    for pattern, num_bins in plan:
        packed_counts.update({size: count * num_bins for size, count in pattern})
    assert packed_counts == histogram and len(plan) < 4 * 2048


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encoder_ids_match_tokenizer(name):
    rng = random.Random(3)
    parts = [*map(chr, range(0x250)), *map(chr, range(0x400, 0x460)), *" .,!\n" * 90]
    parts += [
        "It's",
        "<|endoftext|>",
        "<|ENDOFTEXT|>",
        "e\u0301",
        "ΟΔΟΣ",
        "😀",
        "\u2003",
    ] * 9
    texts = ["".join(rng.choices(parts, k=rng.randrange(60))) for _ in range(3000)]
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))
    encoder = Encoder(tokenizer.to_str())
    assert encoder.works_by_word == name.startswith("word")
    for batch in (texts + parts, [""], ["plain"], ["1"], []):
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in batch
        ]
        assert [
            ids.tolist() for ids in encoder.encode(pa.array(batch, pa.string()))
        ] == expected


@pytest.mark.parametrize("rows", [edge_case_rows(), []], ids=["odd", "empty"])
def test_edge_case_and_empty_tables(spark, as_if_large, rows):
    assert_valid_packing(
        packing_manifest(table(spark, rows), tokenizer_file(), 128), rows, 128
    )


def test_sequences_contain_token_ids_at_piece_offsets(spark):
    packed = pack_pieces(
        tokenize_and_split(table(spark, edge_case_rows()[:9]), tokenizer_file(), 100),
        100,
    )
    sequences = {
        row["sequence_id"]: row for row in to_records(assemble_sequences(packed))
    }
    for row in to_records(packed):
        sequence = sequences[row["sequence_id"]]
        assert sequence["ids"][4 * row["offset"] :][: 4 * row["length"]] == row["ids"]
        assert (
            sequence["doc_ids"][sequence["offsets"].index(row["offset"])]
            == row["doc_id"]
        )


def test_preserves_extra_columns_and_rejects_oversized_pieces(spark):
    pieces = table(spark, [(1, 0, 6), (2, 0, 4)], "doc_id long, piece int, length int")
    packed = to_records(pack_pieces(pieces, 10))
    assert {(row["sequence_id"], row["rank"]) for row in packed} == {(0, "rank")}
    with pytest.raises(ValueError, match="1 pieces"):
        pack_pieces(pieces, 5)


def test_sample_documents(spark, sample_dir):
    rows = [
        (row["doc_id"], row["text"]) for row in read_table_rows(sample_dir, "documents")
    ]
    assert (
        assert_valid_packing(queries.packed_sequences(spark, sample_dir), rows, 2048)
        > 0.99
    )


def test_empty_input_produces_no_sequences(spark):
    pieces = tokenize_and_split(table(spark, []), tokenizer_file())
    assert to_records(assemble_sequences(pack_pieces(pieces))) == []
