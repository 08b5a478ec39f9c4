"""Exact substring deduplication across documents, using longest previous factors (LPF).

A corpus-wide suffix sort does not fit on one machine and is not needed: two suffixes can only share
a prefix of the minimum length if their first windows have the same anchor. The job has four stages.

1. Each document shard counts its anchors, roughly one per 14 bytes of text.
2. Each anchor bucket tells the shards which of their anchors occur more than once.
3. The shards send the segments for those anchors to the buckets, which sort the suffixes and find
   matches using the LPF array.
4. The matches are shuffled back to the shards, which remove the matched spans.

Frequent passages do not skew the buckets: identical segments are deduplicated within each shard,
and the windows of a hot anchor are partitioned individually by a hash of their full content.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, octet_length, pmod, xxhash64

from lendscope.llm.arrays import (
    is_run_start,
    hash_isin,
    lengths_to_offsets,
    slices_by_weight,
    expand_run_lengths,
)
from lendscope.llm.blocks import BLOCK_SCHEMA, pack, unpack
from lendscope.llm.corpus import select_with_doc_id, utf8_text
from lendscope.llm.minimizers import (
    MAX_SEGMENT_WINDOWS,
    build_segments,
    explode_segments,
)
from lendscope.llm.suffix_arrays import compute_longest_previous_factors, sort_suffixes
from lendscope.plans.sizing import get_shuffle_partitions

_RESULT_SCHEMA = "doc_id long, n_bytes long, spans array<struct<start: long, end: long>>, kept binary"
_ANCHOR_COUNT_DTYPE = np.dtype([("anchor", "u4"), ("shard", "i4"), ("count", "u4")])
_SHARED_ANCHOR_DTYPE = np.dtype(
    [("anchor", "u4"), ("bucket", "u4"), ("is_crowded", "?")]
)

# A run of windows that are matched, or inherit the match status of the identical run at ``like``.
_RUN_DTYPE = np.dtype(
    [("shard", "i4"), ("start", "i4"), ("windows", "u1"), ("like", "i4")]
)
_MATCHED = -1

# Per-row overhead added to the text size, so that many empty texts still spread across shards.
_ROW_BYTES = 32

_MIN_SHARD_BYTES = 256 * 1024
_SEGMENTS_PER_SORT = 1024
_SEGMENTS_PER_ANCHOR = 16_000
_SEGMENTS_IN_MEMORY = 400_000

Key = tuple[pa.Scalar, ...]


def remove_repeated_passages(
    docs: DataFrame, min_bytes: int = 50, shard_bytes: int = 8 * 1024**2
) -> DataFrame:
    """Remove substrings of at least ``min_bytes`` that also occur under a smaller ``doc_id``.

    Returns one row per row of ``docs``: ``doc_id``, ``n_bytes``, the maximal removed ``spans``
    as UTF-8 byte offsets, and the ``kept`` bytes, which may end in the middle of a character.
    Matches are computed on the original input and never cross document boundaries.

    Null text is treated as empty, and text shorter than ``min_bytes`` is unchanged. Repeats within
    one id are retained, so duplicate rows get identical results. Long texts are not truncated.
    Rows with a null id and extra columns are ignored; empty input yields an empty result.
    """
    if min_bytes < 1:
        raise ValueError("min_bytes must be positive")
    sharded_df, shard_count = assign_shards(docs, shard_bytes)
    config = _JobConfig(min_bytes, shard_count)

    def count_anchors(key: Key, rows: pa.Table) -> pa.Table:
        return _count_anchors(config, key[0].as_py(), _Shard(rows))

    def find_shared_anchors(key: Key, anchor_counts: pa.Table) -> pa.Table:
        return _find_shared_anchors(
            key[0].as_py(), unpack(anchor_counts, _ANCHOR_COUNT_DTYPE)
        )

    def emit_segments(key: Key, rows: pa.Table, shared_anchors: pa.Table) -> pa.Table:
        blocks = _emit_segments(
            config,
            key[0].as_py(),
            _Shard(rows),
            unpack(shared_anchors, _SHARED_ANCHOR_DTYPE),
        )
        return pa.concat_tables(blocks)

    def match_bucket(blocks: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for runs in _match_bucket(config, blocks):
            yield from pack(runs, runs["shard"]).to_batches()

    def remove_matched_spans(rows: pa.Table, runs: pa.Table) -> pa.Table:
        return _remove_matched_spans(config, _Shard(rows), unpack(runs, _RUN_DTYPE))

    # The texts are shuffled once; all three per-shard stages reuse the same shuffle files.
    shards = sharded_df.groupBy("shard")
    anchors = shards.applyInArrow(count_anchors, BLOCK_SCHEMA).groupBy("receiver")
    shared = anchors.applyInArrow(find_shared_anchors, BLOCK_SCHEMA).groupBy("receiver")
    segments = (
        shards.cogroup(shared)
        .applyInArrow(emit_segments, BLOCK_SCHEMA)
        .groupBy("receiver")
    )
    matches = segments.applyInArrow(match_bucket, BLOCK_SCHEMA).groupBy("receiver")
    return shards.cogroup(matches).applyInArrow(remove_matched_spans, _RESULT_SCHEMA)


def assign_shards(docs: DataFrame, shard_bytes: int) -> tuple[DataFrame, int]:
    """Return a DataFrame of ``doc_id``, binary ``text`` and ``shard``, plus the shard count.

    Assignment depends only on row content, so a recomputed shard has the same offsets. The hash
    includes the text, so rows that share an id are still spread across shards.
    """
    texts_df = select_with_doc_id(docs, utf8_text())
    total_bytes = texts_df.agg(F.sum(octet_length("text") + _ROW_BYTES)).first()[0] or 1
    min_shards = min(
        get_shuffle_partitions(docs), math.ceil(total_bytes / _MIN_SHARD_BYTES)
    )
    shard_count = max(min_shards, math.ceil(total_bytes / shard_bytes))
    shard = pmod(xxhash64("doc_id", "text"), lit(shard_count)).cast("int")
    return texts_df.withColumn("shard", shard), shard_count


@dataclass(frozen=True)
class _JobConfig:
    """The minimum match length and the shard count, which is also the anchor bucket count."""

    window: int
    shards: int

    @property
    def record(self) -> np.dtype:
        """The dtype of a segment shuffled to a bucket, including its bytes and source location."""
        location_fields = [
            ("doc_id", "i8"),
            ("shard", "i4"),
            ("start", "i4"),
            ("windows", "u1"),
        ]
        text_field = ("text", "u1", self.window + MAX_SEGMENT_WINDOWS - 1)
        return np.dtype(
            [("anchor", "u4"), ("bucket", "u4"), *location_fields, text_field]
        )

    def addresses(self, anchors: np.ndarray) -> np.ndarray:
        """Build anchor keys by replacing each anchor's upper 32 bits with its bucket id."""
        return ((anchors >> 32) % self.shards << 32) | (anchors & 0xFFFFFFFF)


class _Shard:
    """A shard's texts, concatenated in a deterministic order regardless of input row order."""

    def __init__(self, docs: pa.Table):
        docs = docs.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        self.doc_ids = docs["doc_id"].to_numpy()
        self.bounds = lengths_to_offsets(pc.binary_length(docs["text"]).to_numpy())
        self.data = np.frombuffer(b"".join(docs["text"].to_pylist()), np.uint8)

    def row_at(self, offsets: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.bounds, offsets, side="right") - 1


def _count_anchors(config: _JobConfig, shard_id: int, shard: _Shard) -> pa.Table:
    segments = build_segments(shard.data, shard.bounds, config.window)
    anchor_keys, counts = np.unique(
        config.addresses(segments["anchor"]), return_counts=True
    )
    return pack(
        _build_records(
            _ANCHOR_COUNT_DTYPE, anchor=anchor_keys, shard=shard_id, count=counts
        ),
        anchor_keys >> 32,
    )


def _find_shared_anchors(bucket: int, anchor_counts: np.ndarray) -> pa.Table:
    _, group_ids = np.unique(anchor_counts["anchor"], return_inverse=True)
    totals = np.bincount(group_ids, anchor_counts["count"])[group_ids]
    shared_counts = anchor_counts[totals > 1]
    is_hot = totals[totals > 1] > _SEGMENTS_PER_ANCHOR
    shared_anchors = _build_records(
        _SHARED_ANCHOR_DTYPE,
        anchor=shared_counts["anchor"],
        bucket=bucket,
        is_crowded=is_hot,
    )
    return pack(shared_anchors, shared_counts["shard"])


def _emit_segments(
    config: _JobConfig, shard_id: int, shard: _Shard, shared_anchors: np.ndarray
) -> Iterator[pa.Table]:
    width = config.record["text"].itemsize
    byte_windows = sliding_window_view(
        np.append(shard.data, np.zeros(width, np.uint8)), width
    )

    def to_records(segments: np.ndarray) -> np.ndarray:
        starts = segments["start"]
        window_counts = segments["windows"]
        anchors = segments["anchor"]
        text = byte_windows[starts]
        text *= np.arange(width) - config.window + 1 < window_counts[:, None]
        location_fields = dict(
            doc_id=shard.doc_ids[shard.row_at(starts)], shard=shard_id, start=starts
        )
        key_fields = dict(anchor=anchors, bucket=config.addresses(anchors) >> 32)
        return _build_records(
            config.record,
            **key_fields,
            **location_fields,
            windows=window_counts,
            text=text,
        )

    def emit_blocks(
        records: np.ndarray, duplicate_runs: np.ndarray
    ) -> Iterator[pa.Table]:
        yield pack(records, records["bucket"])
        yield pack(duplicate_runs, duplicate_runs["shard"], is_passing=True)

    segments = build_segments(shard.data, shard.bounds, config.window)
    is_shared = hash_isin(
        config.addresses(segments["anchor"]), _encode_anchor_keys(shared_anchors)
    )
    records, duplicate_runs = _deduplicate_segments(to_records(segments[is_shared]))
    is_hot = hash_isin(
        _encode_anchor_keys(records),
        _encode_anchor_keys(shared_anchors[shared_anchors["is_crowded"]]),
    )
    yield from emit_blocks(records[~is_hot], duplicate_runs)
    hot_records = records[is_hot]
    for chunk in slices_by_weight(hot_records["windows"], _SEGMENTS_IN_MEMORY):
        yield from emit_blocks(
            *_deduplicate_segments(
                to_records(
                    explode_segments(shard.data, hot_records[chunk], config.window)
                )
            )
        )


def _deduplicate_segments(records: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the first occurrence of each distinct segment, plus runs describing the duplicates.

    A run can only reference an offset in its own shard, so the smallest ``doc_id`` retains one
    occurrence per shard.
    """
    content = np.column_stack([records["text"], records["windows"]])
    _, group_ids = np.unique(
        content.view(f"S{content.shape[1]}").ravel(), return_inverse=True
    )
    order = np.lexsort(
        (records["start"], records["shard"], records["doc_id"], group_ids)
    )
    is_group_start = is_run_start(group_ids[order])
    doc_ids = records["doc_id"][order]
    is_later_doc = doc_ids > doc_ids[is_group_start][group_ids[order]]
    is_first = ~is_later_doc & (is_group_start | is_run_start(records["shard"][order]))
    first_idx = order[is_first]
    duplicate_idx = order[~is_first]
    reference_idx = first_idx[np.cumsum(is_first)[~is_first] - 1]
    reference_starts = np.where(
        is_later_doc[~is_first], _MATCHED, records["start"][reference_idx]
    )
    location_fields = {
        name: records[name][duplicate_idx] for name in ("shard", "start", "windows")
    }
    return records[np.sort(first_idx)], _build_records(
        _RUN_DTYPE, **location_fields, like=reference_starts
    )


def _match_bucket(
    config: _JobConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[np.ndarray]:
    records = np.empty(0, config.record)
    runs = []
    buffer_limit = _SEGMENTS_IN_MEMORY
    for blocks in batches:
        is_passthrough = blocks["is_passing"]
        runs.append(unpack(blocks.filter(is_passthrough), _RUN_DTYPE))
        records = np.append(
            records, unpack(blocks.filter(pc.invert(is_passthrough)), config.record)
        )
        if len(records) > buffer_limit:
            # Deduplicate the buffer so a passage present in every shard cannot exhaust memory.
            records, duplicate_runs = _deduplicate_segments(records)
            buffer_limit = len(records) + _SEGMENTS_IN_MEMORY
            yield duplicate_runs

    order = np.argsort(records["anchor"])
    bounds = np.append(
        np.flatnonzero(is_run_start(records["anchor"][order])), len(order)
    )
    for chunk in slices_by_weight(np.diff(bounds), _SEGMENTS_PER_SORT):
        record_idx = order[bounds[chunk.start] : bounds[chunk.stop]]
        runs.append(_find_matched_runs(config, records[record_idx]))
    yield np.concatenate(runs)


def _find_matched_runs(config: _JobConfig, records: np.ndarray) -> np.ndarray:
    """Return the runs of windows whose longest previous factor is at least the minimum length.

    Each suffix uses its ``doc_id`` as its position, so only earlier documents count as previous.
    """
    segment_idx, offsets = expand_run_lengths(records["windows"])
    prefixes = sliding_window_view(records["text"], config.window, axis=1)[
        segment_idx, offsets
    ]
    order, lcp = sort_suffixes(prefixes)
    lpf = compute_longest_previous_factors(
        records["doc_id"][segment_idx[order]], lcp, config.window
    )
    matched_idx = np.sort(order[lpf >= config.window])
    is_new_run = is_run_start(matched_idx - np.arange(len(matched_idx))) | is_run_start(
        segment_idx[matched_idx]
    )
    run_starts = matched_idx[is_new_run]
    return _build_records(
        _RUN_DTYPE,
        shard=records["shard"][segment_idx[run_starts]],
        start=records["start"][segment_idx[run_starts]] + offsets[run_starts],
        windows=np.diff(np.flatnonzero(is_new_run), append=len(matched_idx)),
        like=_MATCHED,
    )


def _remove_matched_spans(
    config: _JobConfig, shard: _Shard, runs: np.ndarray
) -> pa.Table:
    is_matched = _build_match_mask(len(shard.data), runs)
    is_boundary = is_run_start(is_matched)
    is_boundary[shard.bounds] = True
    boundaries = np.flatnonzero(is_boundary)
    start_idx = np.flatnonzero(is_matched[boundaries])
    starts = boundaries[start_idx]
    match_ends = boundaries[start_idx + 1] + config.window - 1
    rows = shard.row_at(starts)
    is_span_start = is_run_start(rows) | (starts > np.roll(match_ends, 1))
    starts = starts[is_span_start]
    ends = match_ends[np.roll(is_span_start, -1)]
    rows = rows[is_span_start]

    interval_lengths = np.diff(
        np.column_stack([starts, ends]).ravel(), prepend=0, append=len(shard.data)
    )
    retained_bytes = shard.data[
        np.repeat(np.arange(len(interval_lengths)) % 2 == 0, interval_lengths)
    ].tobytes()
    span_bounds = np.searchsorted(rows, np.arange(len(shard.bounds)))
    retained_bounds = shard.bounds - lengths_to_offsets(ends - starts)[span_bounds]
    relative_spans = [starts - shard.bounds[rows], ends - shard.bounds[rows]]
    return pa.table(
        {
            "doc_id": shard.doc_ids,
            "n_bytes": np.diff(shard.bounds),
            "spans": pa.ListArray.from_arrays(
                span_bounds,
                pa.StructArray.from_arrays(relative_spans, ["start", "end"]),
            ),
            "kept": [
                retained_bytes[start:end] for start, end in pairwise(retained_bounds)
            ],
        }
    )


def _build_match_mask(size: int, runs: np.ndarray) -> np.ndarray:
    """Return a boolean mask over offsets 0 to ``size`` marking where matched windows start."""
    is_matched = np.zeros(size + 1, bool)
    while len(runs):
        previous_count = np.count_nonzero(is_matched)
        for offset in range(MAX_SEGMENT_WINDOWS):
            covers_offset = runs["windows"] > offset
            starts = runs["start"][covers_offset]
            reference_starts = runs["like"][covers_offset]
            is_matched[starts + offset] |= (reference_starts == _MATCHED) | is_matched[
                reference_starts + offset
            ]
        # A referenced run may itself have been deduplicated, so iterate to a fixed point.
        runs = runs[
            (runs["like"] != _MATCHED) & (np.count_nonzero(is_matched) > previous_count)
        ]
    return is_matched


def _encode_anchor_keys(records: np.ndarray) -> np.ndarray:
    return (records["bucket"].astype("u8") << 32) | records["anchor"]


def _build_records(dtype: np.dtype, **fields: np.ndarray | int) -> np.ndarray:
    """Build a structured array sized by the first field; wider integers lose their upper bits."""
    records = np.empty(len(next(iter(fields.values()))), dtype)
    for name, values in fields.items():
        records[name] = values
    return records
