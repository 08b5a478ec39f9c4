"""Measure vocabulary divergence between sources of the same language.

A term's probability in a source depends only on its count there. The divergence of two sources is
therefore determined by their contingency table: the number of terms with each pair of counts. Given
a matrix with a row per term and an indicator column per source and count level, its Gram matrix
holds the contingency tables of all source pairs. Each cell's contribution is computed only once,
regardless of how many terms it represents.

Spark partitions the matrix into term shards and source tiles, then sums the contributions of the
block products.
"""

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    expr,
    floor,
    least,
    lit,
    make_valid_utf8,
    pmod,
    sequence,
    when,
    xxhash64,
)

from lendscope.llm.arrays import (
    is_run_start,
    rebatch_by_language,
    release_memory,
    split_words,
    translate_ascii,
)
from lendscope.llm.corpus import valid_text
from lendscope.llm.level_products import joint_tables
from lendscope.plans.lineage import materialize
from lendscope.plans.ordering import number_rows, top_n_per_group
from lendscope.plans.skew import lookup_join

# Fixed-point scale: probabilities are stored as integers so that all arithmetic is exact.
SCALE = 10**9

GROUP_KEY = ["lang", "source"]

_SEPARATORS = "".join(c for c in map(chr, range(128)) if c not in string.ascii_letters)
_BATCH_BYTES = 16 * 1024**2
_COUNT_SCHEMA = "lang string, source string, term string, count long, documents long"
_PAIR_SCHEMA = "lang string, source string, other string, divergence long"


@dataclass(frozen=True)
class DivergenceAudit:
    """Two reports with ``lang``, ``source``, ``divergence`` and its ``rank`` within the source.

    ``pairs`` has a row for each ``other`` source in the same language. ``terms`` has a row for each
    ``term`` that is most overrepresented in the source relative to the language as a whole.
    """

    pairs: DataFrame
    terms: DataFrame


def audit_sources(
    docs: DataFrame,
    min_documents: int = 3,
    top_terms: int = 200,
    *,
    shard_cells: int = 1_000_000,
    tile_sources: int = 64,
) -> DivergenceAudit:
    """Compare the sources within each language by the chi-squared divergence of their terms.

    A term is a run of lowercased ASCII letters and non-ASCII characters. A language's vocabulary is
    the V terms that appear in at least ``min_documents`` of its rows. Given N total occurrences of
    those terms, a term with count c has p = 1 + floor(SCALE * (c + 1) / (N + V)) and contributes
    floor((p - q)^2 / q) against a reference probability q. Each task processes about
    ``shard_cells`` counts from each of two tiles of ``tile_sources`` sources.

    A null text, language or source is treated as an empty string. Sources without terms are still
    compared, and all divergences are 0 in a language with an empty vocabulary. Ties are broken by
    name in UTF-8 order. Rows are not deduplicated or truncated. Other columns are ignored, and
    empty input gives empty output.
    """
    keys = (
        make_valid_utf8(coalesce(col(n).cast("string"), lit(""))) for n in GROUP_KEY
    )
    texts = docs.select(*keys, valid_text()).toDF(*GROUP_KEY, "text")
    counts = materialize(_filtered_term_counts(texts, min_documents))
    groups = materialize(_group_sizes(texts, counts))
    counts = lookup_join(counts, groups, GROUP_KEY, spread_by="term")

    blocks = _assign_blocks(counts, groups, shard_cells, tile_sources)
    pairs = materialize(
        blocks.groupBy("lang", "shard", "own_tile", "other_tile")
        .applyInArrow(_compute_block_divergence, _PAIR_SCHEMA)
        .groupBy(*GROUP_KEY, "other")
        .agg(F.sum("divergence").alias("divergence"))
    )
    ranked = number_rows(pairs, GROUP_KEY, [desc("divergence"), "other"], "rank")
    return DivergenceAudit(ranked, _rank_overrepresented_terms(counts, top_terms))


def _filtered_term_counts(texts: DataFrame, min_documents: int) -> DataFrame:
    """Return non-zero counts by source for terms that meet the minimum document frequency.

    ``opens`` flags the first row of each term within its language.
    """
    # Batches are pre-aggregated before the shuffle; both later aggregations reuse its partitioning.
    return (
        texts.mapInArrow(_count_terms, _COUNT_SCHEMA)
        .repartition("lang", "term")
        .groupBy("lang", "term", "source")
        .agg(F.sum("count").alias("count"), F.sum("documents").alias("documents"))
        .selectExpr(
            "*",
            "sum(count) OVER (PARTITION BY lang, term) AS lang_count",
            "sum(documents) OVER (PARTITION BY lang, term) AS lang_documents",
            "source = min(source) OVER (PARTITION BY lang, term) AS opens",
        )
        .where(col("lang_documents") >= min_documents)
        .select(*GROUP_KEY, "term", "count", "lang_count", "opens")
    )


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    old = string.ascii_uppercase + _SEPARATORS
    new = string.ascii_lowercase + " " * len(_SEPARATORS)
    for lang, batch in rebatch_by_language(batches, _BATCH_BYTES):
        terms, term_ids, bounds = split_words(translate_ascii(batch["text"], old, new))
        if not len(term_ids):
            continue
        sources = batch["source"].dictionary_encode()
        # A composite key lets a single sort group occurrences by source, term and document.
        source_offsets = (
            sources.indices.to_numpy().astype(np.int64) * len(terms) * len(batch)
        )
        sort_keys = np.repeat(source_offsets + np.arange(len(batch)), np.diff(bounds))
        sort_keys += term_ids.astype(np.int64) * len(batch)
        sort_keys.sort()
        run_starts = np.flatnonzero(is_run_start(sort_keys // len(batch)))
        source_idx, term_idx = np.divmod(
            sort_keys[run_starts] // len(batch), len(terms)
        )
        yield pa.record_batch(
            {
                "lang": pa.repeat(lang, len(run_starts)),
                "source": sources.dictionary.take(source_idx),
                "term": terms.take(term_idx),
                "count": np.diff(run_starts, append=len(sort_keys)),
                "documents": np.add.reduceat(
                    is_run_start(sort_keys), run_starts, dtype=np.int64
                ),
            }
        )


def _group_sizes(texts: DataFrame, counts: DataFrame) -> DataFrame:
    """Return each source's in-vocabulary token count (``size``) and its language's totals."""
    zero_counts = texts.select(
        *GROUP_KEY, lit(0).alias("count"), lit(False).alias("opens")
    )
    groups = materialize(
        counts.select(zero_counts.columns)
        .union(zero_counts)
        .groupBy(*GROUP_KEY)
        .agg(F.sum("count").alias("size"), count_if("opens").alias("opened"))
    )
    lang_totals = groups.groupBy("lang").agg(
        F.sum("size").alias("lang_size"),
        F.sum("opened").alias("vocabulary"),
        count("*").alias("sources"),
    )
    return lookup_join(groups.drop("opened"), lang_totals, ["lang"], spread_by="source")


def _assign_blocks(
    counts: DataFrame, groups: DataFrame, shard_cells: int, tile_sources: int
) -> DataFrame:
    """Replicate counts and per-source header rows (null ``term``) to each block that needs them."""
    num_tiles = ceil(col("sources") / tile_sources)
    tile_cells = col("vocabulary") * least("sources", lit(tile_sources))
    num_shards = floor(tile_cells / shard_cells) + 1
    cells = counts.withColumn("shard", pmod(xxhash64("term"), num_shards))
    headers = (
        groups.withColumn("shard", explode(sequence(lit(0), num_shards - 1)))
        .withColumn("total", col("size") + col("vocabulary"))
        .withColumn("allotted", when(col("shard") == 0, col("vocabulary")).otherwise(0))
    )
    tile = col("tile")
    paired_tile = col("partner")
    tile_pairs = array_distinct(
        array(array(tile, paired_tile), array(paired_tile, tile))
    )
    return (
        cells.unionByName(headers, allowMissingColumns=True)
        .withColumn("tile", pmod(xxhash64("source"), num_tiles))
        .withColumn("partner", explode(sequence(lit(0), num_tiles - 1)))
        .withColumn("product", explode(tile_pairs))
        .select(
            *GROUP_KEY,
            "shard",
            "tile",
            col("product")[0].alias("own_tile"),
            col("product")[1].alias("other_tile"),
            "term",
            "count",
            "total",
            "allotted",
        )
    )


def _compute_block_divergence(block: pa.Table) -> pa.Table:
    """Compute one term shard's partial divergence of one tile's sources from another tile's."""
    is_header = block["term"].is_null()
    headers = block.filter(is_header)
    cells = block.filter(pc.invert(is_header))
    sources = headers["source"].combine_chunks()
    terms = cells["term"].combine_chunks().dictionary_encode()
    counts = np.zeros((len(terms.dictionary), len(sources)), np.int64)
    source_idx = pc.index_in(cells["source"], sources).to_numpy()
    counts[terms.indices.to_numpy(), source_idx] = cells["count"].to_numpy()

    left_idx, right_idx = (
        np.flatnonzero(pc.equal(headers["tile"], headers[tile_col]).to_numpy())
        for tile_col in ("own_tile", "other_tile")
    )
    totals = np.maximum(headers["total"].to_numpy(), 1)

    # Terms absent from both tiles have no row in any shard. To account for them, the first shard
    # adds the zero-count contribution for the whole vocabulary, and every shard subtracts it for
    # the terms it contains.
    p_unseen = _probabilities(np.zeros_like(totals), totals)
    sums = (headers["allotted"][0].as_py() - len(counts)) * _chi_squared_term(
        p_unseen[left_idx, None], p_unseen[right_idx]
    )
    for left, right, rows, columns, num_terms in joint_tables(
        counts[:, left_idx], counts[:, right_idx]
    ):
        p = _probabilities(left.counts, totals[left_idx[left.groups]])[rows]
        q = _probabilities(right.counts, totals[right_idx[right.groups]])[columns]
        np.add.at(
            sums,
            (left.groups[rows], right.groups[columns]),
            num_terms * _chi_squared_term(p, q),
        )
    release_memory()

    pair_rows, pair_columns = np.nonzero(left_idx[:, None] != right_idx)
    return pa.table(
        {
            "lang": pa.repeat(block["lang"][0], len(pair_rows)),
            "source": sources.take(left_idx[pair_rows]),
            "other": sources.take(right_idx[pair_columns]),
            "divergence": sums[pair_rows, pair_columns],
        }
    )


def _probabilities(counts: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """Compute smoothed probabilities using Python ints, as count * SCALE can overflow 64 bits."""
    return (1 + SCALE * (counts.astype(object) + 1) // totals.astype(object)).astype(
        np.int64
    )


def _chi_squared_term(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // q


def _rank_overrepresented_terms(counts: DataFrame, top_terms: int) -> DataFrame:
    def probability(count_col: str, size_col: str) -> Column:
        return expr(
            f"1 + CAST({count_col} + 1 AS DECIMAL(20)) * {SCALE} DIV ({size_col} + vocabulary)"
        )

    overrepresented = (
        counts.withColumn("p", probability("count", "size"))
        .withColumn("q", probability("lang_count", "lang_size"))
        .where("p > q")
        .selectExpr(*GROUP_KEY, "term", "(p - q) * (p - q) DIV q AS divergence")
    )
    ranked = top_n_per_group(
        overrepresented, GROUP_KEY, [desc("divergence"), "term"], top_terms
    )
    return ranked.withColumnRenamed("place", "rank")
