"""Entry points that apply each corpus operator, with its production settings, to a whole table."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    lit,
    lower,
    lpad,
    octet_length,
    sha2,
    size,
    transform,
)

from lendscope.llm import (
    collocations,
    divergence,
    exact_dedup,
    language_id,
    line_dedup,
    mixing,
    packing,
    pii,
    simhash,
    substring_dedup,
    top_k,
    toxicity,
    url_filter,
)
from lendscope.llm.pii_mentions import KINDS
from lendscope.llm.settings import (
    ABSORBED_PERCENT,
    MAX_BIT_DISTANCE,
    MAX_PHRASE_WORDS,
    MIN_LINE_CHARS,
    MIN_PASSAGE_BYTES,
    MIN_PHRASE_COUNT,
    MIN_TERM_DOCUMENTS,
    MIXTURE,
    NUM_NEIGHBOURS,
    TOP_OVERREPRESENTED_TERMS,
    QUERY_STRIDE,
    SEQUENCE_TOKENS,
    SHINGLE_WORDS,
    TOP_PHRASES,
    URL_RULES,
    is_held_out,
    tokenizer_file,
)
from lendscope.sources.literals import create_literal_df
from lendscope.sources.tables import read_tables


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate passages; return per-document removal counts and a hash of the remaining text."""
    (docs,) = read_tables(spark, folder, "documents")
    return substring_dedup.remove_repeated_passages(docs, MIN_PASSAGE_BYTES).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - octet_length("kept")).alias("n_removed"),
        size("spans").cast("bigint").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    (docs,) = read_tables(spark, folder, "documents")
    return simhash.group_near_duplicates(docs, SHINGLE_WORDS, MAX_BIT_DISTANCE).select(
        "doc_id",
        lpad(lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
        "component_id",
    )


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's PII spans, plus counts and a hash of those in known formats."""
    (docs,) = read_tables(spark, folder, "documents")
    seeds = F.filter("spans", lambda span: span.is_seed & span.kind.isin(*KINDS))

    def count_seeds(kind: str) -> Column:
        return size(F.filter(seeds, lambda span: span.kind == kind)).cast("bigint")

    def format_spans(spans: Column) -> Column:
        parts = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(parts, ",")

    return pii.find_personal_data(docs).documents.select(
        "doc_id",
        *(count_seeds(kind).alias(f"n_{kind}") for kind in KINDS),
        sha2(format_spans(seeds), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
        size("spans").cast("bigint").alias("n_spans"),
    )


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top ten neighbours by inner product for every hundredth embedding."""
    (embeddings,) = read_tables(spark, folder, "embeddings")
    vectors = embeddings.select(
        "vec_id", top_k.quantize(col("embedding")).alias("vector")
    )
    queries = vectors.where(col("vec_id") % QUERY_STRIDE == 0)
    return top_k.top_k_inner_products(queries, vectors, NUM_NEIGHBOURS)


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate lines; return per-document line counts and a hash of the remaining text."""
    (docs,) = read_tables(spark, folder, "documents")
    kept_sha256 = sha2(coalesce("text", lit("")), 256).alias("kept_sha256")
    deduplicated = line_dedup.dedup_lines(docs, MIN_LINE_CHARS)
    return deduplicated.select("doc_id", "n_lines", "n_dropped", kept_sha256)


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Group exact duplicates, ignoring whitespace, and flag the document kept from each group."""
    (docs,) = read_tables(spark, folder, "documents")
    return exact_dedup.exact_duplicate_groups(docs).select(
        "doc_id",
        "keep_id",
        "group_size",
        (col("doc_id") == col("keep_id")).alias("kept"),
        lower(F.hex("digest")).alias("text_sha256"),
    )


def packed_sequences(
    spark: SparkSession, folder: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the position of each document chunk in packed 2,048-token training sequences."""
    (docs,) = read_tables(spark, folder, "documents")
    return packing.packing_manifest(
        docs, tokenizer_file(tokenizer_dir), SEQUENCE_TOKENS
    )


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's sampled word count in the training mix and its source's target."""
    (docs,) = read_tables(spark, folder, "documents")
    sampled_words = (col("size") * col("copies")).alias("taken")
    plan = mixing.plan_mixture(docs, MIXTURE)
    return plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the allow or block verdict and the matching rule for each page's URL."""
    (pages,) = read_tables(spark, folder, "pages")
    return url_filter.classify_urls(
        pages, create_literal_df(spark, URL_RULES, url_filter.RULES_SCHEMA)
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's toxicity probability with a model trained without held-out labels."""
    docs, labels = read_tables(spark, folder, "documents", "labels")
    model = toxicity.train_toxicity_model(docs, labels.where(~is_held_out()))
    return toxicity.score_toxicity(docs, model).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        (col("score") >= toxicity.THRESHOLD).cast("int").alias("predicted"),
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language and flag low-margin predictions as rejected."""
    (docs,) = read_tables(spark, folder, "documents")
    model = language_id.train_language_model(docs.where(~is_held_out()))
    return language_id.identify_languages(docs, model).select(
        "doc_id",
        is_held_out().alias("held_out"),
        col("closest").alias("lang_pred"),
        "score",
        "margin",
        (col("margin") < language_id.MIN_MARGIN).alias("rejected"),
    )


def source_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """Return each source's divergence from same-language sources and its overrepresented terms."""
    (docs,) = read_tables(spark, folder, "documents")
    audit = divergence.audit_sources(
        docs, MIN_TERM_DOCUMENTS, TOP_OVERREPRESENTED_TERMS
    )

    def to_rows(df: DataFrame, part: str, item_col: str) -> DataFrame:
        projected = df.select(
            *divergence.GROUP_KEY, lit(part), item_col, "divergence", "rank"
        )
        return projected.toDF(*divergence.GROUP_KEY, "part", "item", "value", "rank")

    report = to_rows(audit.pairs, "pair", "other").union(
        to_rows(audit.terms, "term", "term")
    )
    return report.withColumn("rank", col("rank").cast("int"))


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top collocations per language, with the counts used to score them."""
    (docs,) = read_tables(spark, folder, "documents")
    phrases = collocations.mine_collocations(
        docs, MAX_PHRASE_WORDS, MIN_PHRASE_COUNT, ABSORBED_PERCENT
    )
    column_aliases = {"count": "a", "left_count": "l", "right_count": "r", "words": "n"}
    return phrases.where(col("rank") <= TOP_PHRASES).withColumnsRenamed(column_aliases)
