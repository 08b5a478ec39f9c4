"""PII detection by bootstrapped contextual extraction (Agichtein and Gravano, "Snowball", 2000).

The seeds are identifiers in well-known formats and obviously machine-generated keys. Their
surrounding words form patterns, and patterns and identifier-like strings form a bipartite graph
over the corpus. A pattern gains confidence by matching many distinct instances of one kind and
propagates that label to its other instances. These support further patterns in the next pass,
until the labels converge.
"""

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import islice, repeat

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    arrow_udf,
    bool_or,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    inline,
    lit,
    make_valid_utf8,
    sha2,
    size,
    sort_array,
    struct,
    substring,
    unhex,
    when,
)

from lendscope.llm.corpus import ROW_KEY, select_with_row_key, valid_text, row_struct
from lendscope.llm.pii_mentions import (
    KINDS,
    SECRET,
    MIN_CANDIDATE_LENGTH,
    find_mentions,
    looks_like_secret,
    shape_of,
)
from lendscope.plans.lineage import materialize, materialize_counting
from lendscope.plans.skew import find_heavy_keys, salted_join

# An unlabelled instance may still be an identifier, so it penalises a pattern less than an instance
# of another kind, and barely at all if it shares a shape with one of the pattern's labelled
# instances. Smoothing lowers the confidence of low-support patterns to exclude spurious contexts.
UNKNOWN_WEIGHT = 0.25
LOOKALIKE_WEIGHT = 0.01
CONFIDENCE_SMOOTHING = 2.0

_MENTION_SCHEMA = (
    "doc_id long, text_hash long, start int, end int, kind string, instance binary,"
    " shape string, patterns array<string>"
)
_MENTION_ARROW_SCHEMA = pa.schema(
    {
        "doc_id": "int64",
        "text_hash": "int64",
        "start": "int32",
        "end": "int32",
        "kind": "string",
        "instance": "binary",
        "shape": "string",
        "patterns": pa.list_(pa.string()),
    }
)
_MENTIONS_PER_BATCH = 50_000
_DIGEST_BYTES = 16


@dataclass(frozen=True)
class Findings:
    """PII results: ``documents`` holds each row's ``spans``; ``patterns`` the accepted patterns."""

    documents: DataFrame
    patterns: DataFrame


def find_personal_data(
    docs: DataFrame,
    examples: DataFrame | None = None,
    min_confidence: float = 0.7,
    passes: int | None = None,
    *,
    seed_secrets: bool = True,
    min_length: int = MIN_CANDIDATE_LENGTH,
) -> Findings:
    """Detect emails, IPs, card and phone numbers, secrets, and identifiers in similar contexts.

    Each row of ``docs`` gets ``spans``, a list of ``(kind, start, end, is_seed, confidence)``
    sorted by kind and start. Offsets are in code points, with an exclusive end. Seeds are always
    kept and discovered spans never overlap them. Bootstrapping runs to convergence unless
    ``passes`` caps the iterations. ``examples`` supplies ``value`` and ``kind`` rows that seed
    custom kinds, such as employee IDs. Only strings of at least ``min_length`` characters that
    contain a digit or an at sign can be discovered or used as examples.

    Null and empty texts have no spans. Only distinct instances count as evidence, so duplicate rows
    add none and get identical results. Ties go to the kind whose name sorts last. Texts are never
    truncated. Rows with a null id and extra columns are ignored. Empty input gives empty output.
    """
    if passes is not None and passes < 1:
        raise ValueError("passes must be positive")
    texts = select_with_row_key(docs, valid_text())
    scan = partial(_scan_mentions, min_length, seed_secrets)
    mentions, (count,) = materialize_counting(
        texts.mapInArrow(scan, _MENTION_SCHEMA), lit(True)
    )
    is_seed = col("kind").isNotNull()
    seeds = mentions.where(is_seed).select("instance", "kind")
    if examples is not None:
        digest = substring(unhex(sha2("value", 256)), 1, _DIGEST_BYTES)
        seeds = seeds.union(examples.select(digest, "kind").dropna())
    patterns, labels = _bootstrap(mentions, seeds, min_confidence, passes)

    unlabelled = mentions.where(~is_seed).drop("kind")
    hot_keys = find_heavy_keys(unlabelled, ["instance"], count)
    discovered = salted_join(
        unlabelled, labels, ["instance"], spread_by="doc_id", hot=hot_keys
    )
    spans = (
        mentions.where(is_seed)
        .withColumns({"confidence": lit(1.0), "is_seed": lit(True)})
        .unionByName(discovered.withColumn("is_seed", lit(False)))
        .groupBy(*ROW_KEY)
        .agg(_collect_spans().alias("spans"))
    )
    documents = select_with_row_key(docs).join(spans, ROW_KEY, "left")
    return Findings(documents.withColumn("spans", coalesce("spans", array())), patterns)


def redact(docs: DataFrame, findings: Findings) -> DataFrame:
    """Replace each detected span with a placeholder such as ``[EMAIL]``, keeping all columns.

    Overlapping spans merge into one placeholder. Texts without spans, including nulls, are
    unchanged, and duplicate rows are preserved. Rows with a null id are dropped. Empty input gives
    empty output.
    """

    @arrow_udf("string")
    def mask_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
        masked = (
            _mask(text.as_py(), doc_spans.as_py())
            for text, doc_spans in zip(texts, spans)
        )
        return pa.array(masked, pa.string())

    affected = findings.documents.where(size("spans") > 0).dropDuplicates(ROW_KEY)
    text = mask_spans(make_valid_utf8("row.text"), "spans")
    row = col("row").withField("text", text).alias("row")
    return (
        select_with_row_key(docs, row_struct())
        .join(affected, ROW_KEY, "left")
        .select(row)
        .select("row.*")
    )


def _bootstrap(
    mentions: DataFrame, seeds: DataFrame, min_confidence: float, passes: int | None
) -> tuple[DataFrame, DataFrame]:
    """Return the accepted patterns and labelled instances, both with ``kind`` and ``confidence``.

    An instance's kind and confidence are fixed once assigned, so a pass with no new labels has
    converged. Convergence is guaranteed because the number of instances is finite.
    """
    pairs = mentions.select("instance", "shape", explode("patterns").alias("pattern"))
    edges, (count,) = materialize_counting(pairs.distinct(), lit(True))
    hot_instances, hot_patterns = (
        find_heavy_keys(edges, [key], count) for key in ("instance", "pattern")
    )
    labels = materialize(
        _select_most_confident(seeds.withColumn("confidence", lit(1.0)))
    )
    for _ in islice(repeat(None), passes):
        votes = salted_join(
            edges, labels, ["instance"], "left", spread_by="pattern", hot=hot_instances
        )
        patterns = materialize(
            _score_patterns(votes).where(col("confidence") >= min_confidence)
        )
        unlabelled = votes.where(col("kind").isNull()).select("instance", "pattern")
        candidates = salted_join(
            unlabelled, patterns, ["pattern"], spread_by="instance", hot=hot_patterns
        )
        new_labels, (new_count,) = materialize_counting(
            _select_most_confident(candidates), lit(True)
        )
        if not new_count:
            break
        labels = labels.union(new_labels)
    return patterns, labels


def _score_patterns(votes: DataFrame) -> DataFrame:
    """Return each pattern's best-supported kind, scored by its smoothed share of the evidence."""
    has_label = col("kind").isNotNull()
    support = F.sum(col("confidence").cast("decimal(7, 6)"))
    kind_stats = struct(
        "kind", support.alias("support"), F.count("*").alias("instances")
    )
    weight = when(col("is_familiar"), LOOKALIKE_WEIGHT).otherwise(UNKNOWN_WEIGHT)
    evidence = coalesce("support", col("instances") * weight.cast("decimal(7, 6)"))
    best = F.max(when(has_label, struct("evidence", "kind")))
    return (
        votes.groupBy("pattern", "shape", "kind")
        .agg(kind_stats.alias("own"))
        .groupBy("pattern", "shape")
        .agg(
            collect_list("own").alias("kinds"), bool_or(has_label).alias("is_familiar")
        )
        .select("pattern", "is_familiar", inline("kinds"))
        .groupBy("pattern", "kind")
        .agg(F.sum(evidence).alias("evidence"))
        .groupBy("pattern")
        .agg(
            best["kind"].alias("kind"),
            (best["evidence"] / (F.sum("evidence") + CONFIDENCE_SMOOTHING)).alias(
                "confidence"
            ),
        )
    )


def _select_most_confident(labels: DataFrame) -> DataFrame:
    best = F.max(struct("confidence", "kind")).alias("best")
    return (
        labels.groupBy("instance")
        .agg(best)
        .select("instance", "best.kind", "best.confidence")
    )


def _collect_spans() -> Column:
    span = struct("kind", "start", "end", "is_seed", "confidence").alias("span")
    kind_order = array_position(lit(list(KINDS)), col("kind"))
    sortable_span = struct(kind_order == 0, kind_order, span)
    return sort_array(collect_set(sortable_span))["span"]


def _scan_mentions(
    min_length: int, seed_secrets: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield batches of mentions, hashing each value so that raw values are never stored."""
    rows = []
    for batch in batches:
        for doc_id, text_hash, text in zip(*batch.columns):
            text = text.as_py()
            for (start, end, kind), patterns in find_mentions(text, min_length):
                value = text[start:end]
                instance = hashlib.sha256(value.encode()).digest()[:_DIGEST_BYTES]
                # Validated formats get no shape, so invalid values don't count as their lookalikes.
                shape = None if kind else shape_of(value)
                if seed_secrets and not kind and looks_like_secret(value):
                    kind = SECRET
                location = (doc_id.as_py(), text_hash.as_py(), start, end)
                rows.append((*location, kind, instance, shape, patterns))
            if len(rows) >= _MENTIONS_PER_BATCH:
                yield pa.record_batch(list(zip(*rows)), schema=_MENTION_ARROW_SCHEMA)
                rows = []
    if rows:
        yield pa.record_batch(list(zip(*rows)), schema=_MENTION_ARROW_SCHEMA)


def _mask(text: str | None, spans: list[dict] | None) -> str | None:
    if not spans:
        return text
    parts, offset = [], 0
    for span in sorted(spans, key=lambda span: span["start"]):
        if span["start"] >= offset:
            parts += [text[offset : span["start"]], f"[{span['kind'].upper()}]"]
        offset = max(offset, span["end"])
    return "".join([*parts, text[offset:]])
