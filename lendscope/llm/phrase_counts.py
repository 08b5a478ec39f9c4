"""Exact counts of frequent phrases in a corpus, using a bucketed sort of word suffixes.

Suffixes are partitioned by language and first two words, so a bucket holds every occurrence of its
phrases and can prune infrequent ones while sorting. A bucket skewed by a common prefix is split
across several tasks. These only emit partial prefix counts for Spark to sum, and repartition the
suffixes by a prefix one word longer. No vocabulary is collected or broadcast.
"""

import string
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, replace
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, octet_length, pmod, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema

from lendscope.llm.arrays import (
    rebatch_by_language,
    release_memory,
    group_indices,
    translate_ascii,
)
from lendscope.llm.word_suffixes import BucketedSuffixes, Suffixes
from lendscope.plans.lineage import materialize, materialize_counting
from lendscope.plans.sizing import get_shuffle_partitions
from lendscope.plans.skew import lookup_join

# Phrases never span these characters.
PHRASE_DELIMITERS = ".,;:!?\n\v\f\r"

_BATCH_BYTES = 4 * 1024**2

# Each row holds either a phrase count, or a byte count for a bucket with an optional suffix payload.
_ROW_ARROW_SCHEMA = pa.schema(
    {
        "lang": "string",
        "phrase": "string",
        "count": "int64",
        "bucket": "int64",
        "bytes": "int64",
        "sender": "int64",
        "suffixes": "binary",
        "weights": "binary",
    }
)


def count_phrases(
    texts_df: DataFrame,
    max_words: int,
    min_count: int,
    bucket_bytes: int = 16 * 1024**2,
) -> DataFrame:
    """Return ``lang``, ``phrase`` and ``count`` for all words and for frequent multi-word phrases.

    ``texts_df`` must have non-null ``lang`` and ``text`` columns. Each task sorts about
    ``bucket_bytes`` of suffixes at a time, and buckets over twice that size are split.
    """
    (total_bytes,) = texts_df.agg(F.sum(octet_length("text"))).first()
    schema = from_arrow_schema(_ROW_ARROW_SCHEMA)
    sort_round = _SuffixSortRound(
        2,
        max_words,
        min_count,
        (total_bytes or 0) * (max_words - 1) // bucket_bytes + 1,
    )
    stats_df = materialize(
        texts_df.mapInArrow(sort_round.survey, schema)
        .groupBy("lang", "phrase", "bucket")
        .agg(F.sum("count").alias("count"), F.sum("bytes").alias("bytes"))
    )
    has_bucket = col("bucket").isNotNull()
    result_dfs = [stats_df]
    blocks_df = texts_df.mapInArrow(sort_round.route, schema)
    remaining = True
    while remaining:
        skewed_buckets_df = (
            result_dfs[-1]
            .where(has_bucket)
            .groupBy("bucket")
            .agg(ceil(F.sum("bytes") / bucket_bytes).alias("slices"))
            .where(col("slices") > 2)
        )
        result_df, (remaining,) = materialize_counting(
            lookup_join(
                blocks_df,
                materialize(skewed_buckets_df),
                ["bucket"],
                "left",
                spread_by="sender",
            )
            .withColumn("slice", pmod(xxhash64("sender", "suffixes"), "slices"))
            .repartition(get_shuffle_partitions(texts_df), "bucket", "slice")
            .groupBy("bucket", "slice")
            .applyInArrow(sort_round.counter(), schema),
            has_bucket,
        )
        result_dfs.append(result_df)
        blocks_df = result_df.where(has_bucket)
        sort_round = replace(sort_round, leading=sort_round.leading + 1)
    return (
        reduce(
            DataFrame.union,
            (df.select("lang", "phrase", "count") for df in result_dfs[1:]),
        )
        .where(col("phrase").isNotNull())
        .groupBy("lang", "phrase")
        .agg(F.sum("count").alias("count"))
        .where(col("count") >= min_count)
        .union(stats_df.where(~has_bucket).select("lang", "phrase", "count"))
    )


@dataclass(frozen=True)
class _SuffixSortRound:
    """Executor-side logic for one round, with suffixes bucketed by their first ``leading`` words."""

    leading: int
    max_words: int
    min_count: int
    bucket_count: int

    def survey(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield word counts and the number of bytes that ``route`` will send to each bucket."""
        for lang, suffixes in self._read(batches):
            yield from _to_count_batches(lang, [suffixes.word_counts()])
            bucketed = self._routed(lang, suffixes, self.leading)
            buckets, bucket_idx = np.unique(bucketed.buckets, return_inverse=True)
            sizes = np.bincount(bucket_idx, pc.binary_length(bucketed.texts).to_numpy())
            yield _rows(bucket=buckets, bytes=sizes.astype(np.int64))

    def route(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, suffixes in self._read(batches):
            yield _pack_suffixes(lang, self._routed(lang, suffixes, self.leading))

    def counter(self) -> Callable[[pa.Table], pa.Table]:
        def count_bucket_phrases(blocks: pa.Table) -> pa.Table:
            languages = blocks["lang"].unique().to_pylist()
            batches = [
                batch for lang in languages for batch in self._count(lang, blocks)
            ]
            release_memory()
            return pa.Table.from_batches(batches, _ROW_ARROW_SCHEMA).combine_chunks()

        return count_bucket_phrases

    def _count(self, lang: str, blocks: pa.Table) -> Iterator[pa.RecordBatch]:
        """Count a bucket's frequent phrases, or count a slice's prefixes and rebucket its suffixes."""
        suffixes = _unpack_suffixes(blocks.filter(pc.equal(blocks["lang"], lang)))
        leading = self.leading
        if blocks["slice"][0].is_valid:
            yield from _to_count_batches(
                lang, suffixes.phrase_counts(leading, leading, 1)
            )
            yield _pack_suffixes(lang, self._routed(lang, suffixes, leading + 1))
        else:
            frequent_phrases = suffixes.phrase_counts(
                leading, self.max_words, self.min_count
            )
            yield from _to_count_batches(lang, frequent_phrases)

    def _read(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[tuple[str, Suffixes]]:
        from_chars = string.ascii_uppercase + PHRASE_DELIMITERS
        to_chars = string.ascii_lowercase
        for lang, batch in rebatch_by_language(batches, _BATCH_BYTES):
            lines = translate_ascii(
                batch["text"], from_chars, to_chars.ljust(len(from_chars), "\n")
            )
            yield lang, Suffixes.at_every_word(_split_lines(lines), self.max_words)

    def _routed(self, lang: str, suffixes: Suffixes, leading: int) -> BucketedSuffixes:
        return suffixes.routed(
            leading, self.bucket_count, xxhash.xxh3_64_intdigest(lang.encode())
        )


def _pack_suffixes(lang: str, bucketed: BucketedSuffixes) -> pa.RecordBatch:
    """Serialize suffixes as compressed newline-delimited text, one row per bucket."""
    groups = list(group_indices(bucketed.buckets))
    if not groups:
        return _rows(lang=[])
    offsets = np.cumsum([0, *map(len, groups)])
    texts_by_bucket = pa.LargeListArray.from_arrays(
        offsets, bucketed.texts.take(np.concatenate(groups))
    )
    lines = pc.binary_join(texts_by_bucket, pa.scalar("\n", bucketed.texts.type))
    compress = zstandard.ZstdCompressor(level=2).compress
    return _rows(
        lang=pa.repeat(lang, len(groups)),
        bucket=[bucketed.buckets[group[0]] for group in groups],
        bytes=pc.binary_length(lines),
        sender=np.full(len(groups), xxhash.xxh32_intdigest(bucketed.buckets)),
        suffixes=[compress(text.as_buffer()) for text in lines],
        weights=[compress(bucketed.weights[group]) for group in groups],
    )


def _unpack_suffixes(blocks: pa.Table) -> Suffixes:
    decompress = zstandard.ZstdDecompressor().decompress
    lines = pa.array(map(decompress, blocks["suffixes"].to_pylist()), pa.string())
    weights = b"".join(map(decompress, blocks["weights"].to_pylist()))
    return Suffixes.whole(_split_lines(lines), np.frombuffer(weights, np.int64))


def _split_lines(texts: pa.Array) -> pa.Array:
    return pc.split_pattern(texts, "\n").flatten()


def _to_count_batches(
    lang: str, phrase_counts: Iterable[tuple[pa.Array, np.ndarray]]
) -> Iterator[pa.RecordBatch]:
    for phrases, counts in phrase_counts:
        yield _rows(lang=pa.repeat(lang, len(counts)), phrase=phrases, count=counts)


def _rows(**columns: object) -> pa.RecordBatch:
    """Build a record batch matching ``_ROW_ARROW_SCHEMA``, filling missing columns with nulls."""
    batch = pa.record_batch(columns)
    arrays = [
        batch[name] if name in columns else pa.nulls(len(batch))
        for name in _ROW_ARROW_SCHEMA.names
    ]
    return pa.record_batch(arrays, names=_ROW_ARROW_SCHEMA.names).cast(
        _ROW_ARROW_SCHEMA
    )
