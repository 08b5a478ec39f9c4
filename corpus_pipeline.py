"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage consumes the previous stage's output, and all but the last preserve the input columns.
Rows with a null ``doc_id`` are dropped, null text is treated as empty, and text is never truncated.
Extra columns pass through regardless of their names, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from lendscope.llm import line_dedup, mixing, packing, settings, simhash, toxicity
from lendscope.plans.lineage import (
    joining_by_buckets,
    materialize,
    materialize_in_buckets,
)
from lendscope.plans.sizing import get_shuffle_partitions
from lendscope.sinks.runs import publish
from lendscope.sources.tables import read_tables


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic rows using a model trained on the labels table. Duplicates get the same result."""
    (labels,) = read_tables(spark, sf_dir, "labels")
    model = toxicity.train_toxicity_model(docs, labels.where(~settings.is_held_out()))
    return toxicity.drop_toxic(docs, model)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines also found under a lower ``doc_id``. Keep all rows and update ``n_chars``."""
    row = col("row").withField("text", col("text"))
    if "n_chars" in docs.columns:
        new_length = length("text").cast(docs.schema["n_chars"].dataType)
        n_chars = when(col("n_dropped") > 0, new_length).otherwise(col("row.n_chars"))
        row = row.withField("n_chars", n_chars)
    deduplicated = line_dedup.dedup_lines(docs, settings.MIN_LINE_CHARS)
    return deduplicated.select(row.alias("row")).select("row.*")


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id in each near-duplicate cluster and drop duplicate rows."""
    return simhash.drop_near_duplicates(
        docs, settings.SHINGLE_WORDS, settings.MAX_BIT_DISTANCE
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources to their target weights. Upsampled copies are rows with the same id."""
    return mixing.mix_sources(docs, settings.MIXTURE)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every chunk of every row, including duplicates, to a training sequence."""
    return packing.packing_manifest(
        docs, settings.tokenizer_file(), settings.SEQUENCE_TOKENS
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("simhash_near_dedup", drop_near_duplicates),
    ("source_mixing", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage to Parquet."""
    _, last_stage = STAGES[-1]
    return materialize(last_stage(spark, _prepare_corpus(spark, sf_dir), sf_dir))


def publish_sequences(spark: SparkSession, sf_dir: str, output: str) -> DataFrame:
    """Like ``run``, but publish the packed token ids themselves, ready for training."""
    docs = _prepare_corpus(spark, sf_dir)
    capacity = settings.SEQUENCE_TOKENS
    chunks = packing.tokenize_and_split(docs, settings.tokenizer_file(), capacity)
    sequences = packing.assemble_sequences(packing.pack_pieces(chunks, capacity))
    return publish(sequences, output, "sequences")


def _prepare_corpus(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages before packing, bucketing by ``doc_id`` once to avoid reshuffling the text."""
    (docs,) = read_tables(spark, sf_dir, "documents")
    num_buckets = get_shuffle_partitions(docs)
    with joining_by_buckets(spark):
        for index, (_, stage) in enumerate(STAGES[:-1]):
            stage_df = stage(spark, docs, sf_dir)
            partitioned_df = (
                stage_df if index else stage_df.repartition(num_buckets, "doc_id")
            )
            docs = materialize_in_buckets(partitioned_df, "doc_id", num_buckets)
    return docs
