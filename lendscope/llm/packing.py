"""Pack documents into training sequences without splitting those that fit (Ding et al., 2024).

Bin packing is planned for the whole corpus at once from a histogram of piece lengths. The histogram
has at most ``capacity`` rows regardless of the number of pieces. Each piece is then assigned a slot
in the plan based on its rank among pieces of the same length.
"""

from collections import Counter
from collections.abc import Iterator
from itertools import islice
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    call_function,
    col,
    collect_list,
    concat,
    crc32,
    lit,
    sort_array,
    struct,
    when,
    xxhash64,
)

from lendscope.llm.arrays import release_memory
from lendscope.llm.bin_plans import Plan, plan_bins
from lendscope.llm.corpus import select_with_doc_id, valid_text, row_struct
from lendscope.llm.tokens import Encoder
from lendscope.plans.lineage import materialize
from lendscope.plans.ordering import running_total_by_ranges
from lendscope.sources.literals import create_literal_df

_PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"
_PIECE_ARROW_SCHEMA = pa.schema(
    {
        "doc_id": "int64",
        "piece": "int32",
        "start": "int64",
        "length": "int64",
        "ids": "binary",
    }
)
_PIECES_PER_BATCH = 1000
_SLOT_SCHEMA = (
    "length long, first_rank long, last_rank long, sequences long, first_sequence long,"
    " first_offset long"
)


def tokenize_and_split(
    docs: DataFrame, tokenizer_file: str, capacity: int = 2048, eos_token_id: int = 0
) -> DataFrame:
    """Tokenize documents, append ``eos_token_id``, and split those longer than ``capacity``.

    Returns ``doc_id``, a 0-based ``piece`` index, its ``start`` in the document, ``length`` and
    ``ids`` as little-endian uint32 values. The tokenizer file is read on the driver.

    A null or empty text produces only the EOS token. Duplicate rows produce duplicate pieces, as
    upsampled mixtures require. Extra columns and rows without an id are ignored, and empty input
    produces empty output.
    """
    if capacity < 1:
        raise ValueError("capacity must be positive")
    tokenizer_config = Path(tokenizer_file).read_text(encoding="utf-8")

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        pieces = _iter_pieces(batches, tokenizer_config, capacity, eos_token_id)
        while rows := list(islice(pieces, _PIECES_PER_BATCH)):
            yield pa.record_batch(list(zip(*rows)), schema=_PIECE_ARROW_SCHEMA)
        release_memory()

    return select_with_doc_id(docs, valid_text()).mapInArrow(
        tokenize_partition, _PIECE_SCHEMA
    )


def pack_pieces(pieces_df: DataFrame, capacity: int = 2048) -> DataFrame:
    """Assign a ``sequence_id`` and ``offset`` to rows with ``doc_id``, ``piece`` and ``length``.

    Sequences are filled contiguously from 0 and hold at most ``capacity`` tokens. Pieces of equal
    length are ordered deterministically by hash. Existing ``sequence_id`` and ``offset`` columns
    are replaced; all others are kept. Raises ``ValueError`` for lengths outside 1 to ``capacity``.
    """
    pieces_df = pieces_df.drop("sequence_id", "offset")
    length = col("length").cast("bigint").alias("length")
    materialized_df = materialize(
        pieces_df.select(length, "doc_id", "piece", row_struct())
    )
    valid_length = when(col("length").between(1, capacity), col("length"))
    histogram = dict(materialized_df.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(f"{histogram[None]} pieces do not have 1 to {capacity} tokens")
    # The plan has a few patterns per distinct length, so its size depends only on the capacity.
    slots_df = create_literal_df(
        pieces_df.sparkSession,
        _iter_slots(plan_bins(histogram, capacity)),
        _SLOT_SCHEMA,
    )

    order_by = [xxhash64("doc_id", "piece"), "doc_id", "piece"]
    relative_rank = col("rank") - col("first_rank")
    # Assign round-robin to spread adjacent ranks, such as copies of a document, across sequences.
    sequence_id = col("first_sequence") + relative_rank % col("sequences")
    slot_idx = call_function("div", relative_rank, col("sequences"))
    offset = col("first_offset") + slot_idx * col("length")
    return (
        running_total_by_ranges(materialized_df, ["length"], order_by, lit(1), "rank")
        .join(broadcast(slots_df), "length")
        .where(col("rank").between(col("first_rank"), col("last_rank")))
        .select("row.*", sequence_id.alias("sequence_id"), offset.alias("offset"))
    )


def packing_manifest(
    docs: DataFrame, tokenizer_file: str, capacity: int = 2048
) -> DataFrame:
    """Split and pack documents, replacing each piece's token ids with an ``ids_crc32`` checksum."""
    pieces_df = tokenize_and_split(docs, tokenizer_file, capacity)
    return pack_pieces(
        pieces_df.withColumn("ids_crc32", crc32("ids")).drop("ids"), capacity
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Concatenate packed pieces into rows of ``sequence_id``, ``ids``, ``doc_ids`` and ``offsets``.

    A document that was packed twice is listed twice. Empty input produces empty output.
    """
    pieces = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    return packed_df.groupBy("sequence_id").agg(
        aggregate(pieces["ids"], lit(b""), lambda acc, x: concat(acc, x)).alias("ids"),
        pieces["doc_id"].alias("doc_ids"),
        pieces["offset"].alias("offsets"),
    )


def _iter_pieces(
    batches: Iterator[pa.RecordBatch],
    tokenizer_config: str,
    capacity: int,
    eos_token_id: int,
) -> Iterator[tuple]:
    encoder = None
    for batch in batches:
        encoder = encoder or Encoder(tokenizer_config)
        for doc_id, ids in zip(
            batch["doc_id"].to_pylist(), encoder.encode(batch["text"])
        ):
            ids = np.append(ids, np.uint32(eos_token_id)).astype("<u4", copy=False)
            for piece_idx, start in enumerate(range(0, len(ids), capacity)):
                tokens = ids[start : start + capacity]
                yield doc_id, piece_idx, start, len(tokens), tokens.tobytes()


def _iter_slots(plan: Plan) -> Iterator[tuple[int, ...]]:
    """Yield the rank range and starting position for each piece length in each pattern."""
    assigned_counts, sequence_id = Counter(), 0
    for pattern, num_sequences in plan:
        offset = 0
        for length, count in pattern:
            first_rank = assigned_counts[length] + 1
            assigned_counts[length] += count * num_sequences
            yield length, first_rank, assigned_counts[
                length
            ], num_sequences, sequence_id, offset
            offset += count * length
        sequence_id += num_sequences
