"""Compression-based language identification (Benedetto, Caglioti and Loreto, 2002).

Each language has a Zstandard raw-content dictionary of its top words by document frequency. The
most frequent come last, where back-references are cheapest. A text is compressed with every
dictionary and assigned the language with the smallest output, unless the runner-up is too close.
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_min,
    array_position,
    array_sort,
    arrow_udf,
    broadcast,
    col,
    collect_list,
    concat,
    desc,
    explode,
    get,
    lit,
    lower,
    octet_length,
    pmod,
    regexp_extract_all,
    regexp_replace,
    sort_array,
    struct,
    when,
    xxhash64,
)

from lendscope.llm.corpus import (
    ROW_KEY,
    select_with_doc_id,
    select_with_row_key,
    valid_text,
    row_struct,
)
from lendscope.plans.lineage import materialize
from lendscope.plans.ordering import running_total_by_ranges
from lendscope.plans.sizing import broadcast_if_small, collect_reference_rows
from lendscope.sources.literals import create_literal_df

UNDETERMINED = "und"
MIN_MARGIN = 0.04

# Cap on the combined size of all dictionaries, since they are sent to every executor.
MAX_MODEL_BYTES = 32 * 1024**2

_LETTER = r"\p{L}\p{M}"

# Text in scripts without spaces is split into dictionary entries of at most this many letters.
_MAX_ENTRY_LENGTH = 32

# Zstandard stores barely compressible blocks raw, which would hide the few bytes a dictionary saves
# on a short text. Highly compressible padding prevents that and affects all languages equally.
_PADDING = bytes(48)

# Compress in chunks, or a long text would mostly match against itself instead of the dictionary.
_CHUNK_BYTES = 2048

_LANGUAGE_SCHEMA = "lang string, texts long"


@dataclass(frozen=True)
class LanguageModel:
    """Compression dictionaries by language, most frequent language first. The order breaks ties."""

    dictionaries: Mapping[str, str]


def train_language_model(
    docs: DataFrame, max_training_rows: int = 4000, dictionary_bytes: int = 128 * 1024
) -> LanguageModel:
    """Train a dictionary for each ``lang`` on at most ``max_training_rows`` untruncated texts.

    Texts are deduplicated and sampled deterministically by hash. Rows with no id, no language or
    no letters are ignored. If no rows remain, the model is empty.
    """
    lang = col("lang").cast("string").alias("lang")
    labelled_df = select_with_row_key(docs, lang, valid_text()).where(
        col("lang").isNotNull() & _has_letter()
    )
    deduped_df = materialize(
        labelled_df.groupBy("lang", "text_hash").agg(F.min("doc_id").alias("doc_id"))
    )
    lang_counts = collect_reference_rows(
        deduped_df.groupBy("lang").count(), "languages"
    )
    lang_counts.sort(key=lambda row: (-row["count"], row.lang))

    # Downsample first so that only about twice the required number of rows is ranked.
    hash_bucket = pmod(xxhash64("text_hash"), col("texts"))
    lang_counts_df = broadcast(
        create_literal_df(docs.sparkSession, lang_counts, _LANGUAGE_SCHEMA)
    )
    candidates_df = deduped_df.join(lang_counts_df, "lang").where(
        hash_bucket < 2 * max_training_rows + 20
    )
    ranked_df = running_total_by_ranges(
        candidates_df, ["lang"], ["text_hash"], lit(1), "place"
    )
    sample_keys_df = materialize(ranked_df.where(col("place") <= max_training_rows))
    sample_df = labelled_df.join(
        broadcast_if_small(sample_keys_df), [*ROW_KEY, "lang"], "left_semi"
    ).distinct()

    bytes_per_lang = min(dictionary_bytes, MAX_MODEL_BYTES // max(len(lang_counts), 1))
    dictionaries = dict(_build_dictionaries(sample_df, bytes_per_lang).collect())
    return LanguageModel(
        {row.lang: dictionaries.get(row.lang, "") for row in lang_counts}
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, min_margin: float = MIN_MARGIN
) -> DataFrame:
    """Return ``doc_id``, ``closest`` language, ``margin``, ``score``, ``lang`` and ``row`` per row.

    ``margin`` is the fraction of bytes the closest language saves over the runner-up, or over an
    empty dictionary for a single-language model. ``score`` maps it to the range 0 to 1, with
    ``min_margin`` at 0.5. Below that threshold, ``lang`` is ``und``.

    If the text is null, empty or has no letters, or the model is empty, ``closest`` is ``und`` and
    the score is 0. The result depends only on the full text, so duplicate rows get the same result.
    Rows without an id are ignored, and empty input produces empty output.
    """
    if min_margin <= 0:
        raise ValueError("min_margin must be positive")
    languages = list(model.dictionaries)
    dictionaries = [text.encode() for text in model.dictionaries.values()]
    dictionaries += [b""] * (2 - len(languages))

    @arrow_udf("array<long>")
    def compressed_sizes_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        compressors = [_build_compressor(dictionary) for dictionary in dictionaries]
        for texts in batches:
            sizes = [
                size
                for text in texts
                for size in _compressed_sizes(text.as_py(), compressors)
            ]
            offsets = np.arange(len(texts) + 1) * len(compressors)
            yield pa.ListArray.from_arrays(offsets, pa.array(sizes, pa.int64()))

    lang_sizes = F.slice("sizes", 1, len(languages))
    min_size = array_min(lang_sizes)
    runner_up_size = array_sort("sizes")[1]
    closest_lang = get(
        lit([UNDETERMINED, *languages]),
        array_position(lang_sizes, min_size).cast("int"),
    )
    margin = col("margin")
    return (
        select_with_doc_id(docs, row_struct(), valid_text())
        .withColumn("is_judged", _has_letter() & lit(bool(languages)))
        .withColumn(
            "sizes", compressed_sizes_udf(_normalize_text(col("text")).cast("binary"))
        )
        .withColumn(
            "closest", when(col("is_judged"), closest_lang).otherwise(UNDETERMINED)
        )
        .withColumn(
            "margin",
            when(col("is_judged"), 1 - min_size / runner_up_size).otherwise(0.0),
        )
        .select(
            "doc_id",
            "closest",
            "margin",
            (margin / (margin + min_margin)).alias("score"),
            when(margin >= min_margin, col("closest"))
            .otherwise(UNDETERMINED)
            .alias("lang"),
            "row",
        )
    )


def _normalize_text(text: Column) -> Column:
    """Lowercase the text and keep only its words, with one space before and after each."""
    return regexp_replace(
        concat(lit(" "), lower(text), lit(" ")), f"[^{_LETTER}]+", " "
    )


def _build_compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    """Build a compressor that can match short words and writes a minimal frame header."""
    parameters = zstandard.ZstdCompressionParameters(
        strategy=zstandard.STRATEGY_GREEDY,
        min_match=4,
        search_log=3,
        hash_log=17,
        chain_log=17,
        window_log=22,
        write_content_size=False,
    )
    zstd_dict = zstandard.ZstdCompressionDict(
        dictionary, zstandard.DICT_TYPE_RAWCONTENT
    )
    zstd_dict.precompute_compress(compression_params=parameters)
    return zstandard.ZstdCompressor(dict_data=zstd_dict, compression_params=parameters)


def _compressed_sizes(
    text: bytes, compressors: Sequence[zstandard.ZstdCompressor]
) -> list[int]:
    chunks = [
        text[i : i + _CHUNK_BYTES] + _PADDING for i in range(0, len(text), _CHUNK_BYTES)
    ]
    return [
        sum(map(len, map(compressor.compress, chunks))) for compressor in compressors
    ]


def _has_letter() -> Column:
    return col("text").rlike(r"\p{L}")


def _build_dictionaries(sample_df: DataFrame, size: int) -> DataFrame:
    """Concatenate each language's top words by document frequency, up to ``size`` bytes."""
    entries = regexp_extract_all(
        lower("text"), lit(f"[{_LETTER}]{{1,{_MAX_ENTRY_LENGTH}}}"), 0
    )
    words_df = sample_df.select("lang", explode(array_distinct(entries)).alias("word"))
    ranked_df = running_total_by_ranges(
        words_df.groupBy("lang", "word").count(),
        ["lang"],
        [desc("count"), xxhash64("word"), "word"],
        octet_length("word") + 1,
        "filled",
    )
    words_by_freq_asc = sort_array(collect_list(struct("filled", "word")), asc=False)[
        "word"
    ]
    top_words_df = ranked_df.where(col("filled") <= size)
    return top_words_df.groupBy("lang").agg(
        concat(array_join(words_by_freq_asc, " "), lit(" "))
    )
