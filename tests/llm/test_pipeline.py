"""The abusive word in these tests is made up."""

import zlib

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, concat, length, lit, when

import corpus_pipeline
from lendscope.plans.lineage import (
    joining_by_buckets,
    materialize,
    materialize_in_buckets,
)
from lendscope.plans.sizing import get_shuffle_partitions
from lendscope.sources.literals import create_literal_df
from tests.llm.corpora import edge_case_rows, generate_text, table, drop_null_ids
from tests.llm.test_packing import assert_valid_packing
from tests.llm.test_toxicity import LABELS_SCHEMA, make_labelled_corpus
from tests.support import (
    to_multiset,
    index_by_key,
    get_published_path,
    to_records,
    settings,
)


def write_corpus(spark, corpus_dir, rows, labels):
    source = when(col("doc_id") % 4 > 0, concat(lit("site"), col("doc_id") % 2))
    docs = table(spark, rows).withColumns({"source": source, "n_chars": length("text")})
    docs.write.parquet(f"{corpus_dir}/documents.parquet")
    create_literal_df(spark, labels, LABELS_SCHEMA).write.parquet(
        f"{corpus_dir}/labels.parquet"
    )


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """Write a corpus with edge cases, toxic texts and near-duplicates, and return its directory."""
    corpus_dir = str(tmp_path_factory.mktemp("corpus"))
    rows, labels = make_labelled_corpus(range(2000, 2160))
    article = generate_text(-1, 3000)
    rows += [*edge_case_rows(), (20, article), (21, f"{article} indeed")]
    write_corpus(spark, corpus_dir, rows, labels)
    return corpus_dir


@pytest.fixture(scope="module")
def stages(spark, corpus):
    """Return the pipeline input and each stage's output as Arrow tables, keyed by stage name."""
    docs = spark.read.parquet(f"{corpus}/documents.parquet")
    results = {"input": docs.toArrow()}
    for name, stage in corpus_pipeline.STAGES:
        docs = materialize(stage(spark, docs, corpus))
        results[name] = docs.toArrow()
    return results


def texts(result):
    return list(to_multiset(result, "doc_id", "text").elements())


def test_all_stages_except_last_preserve_schema(stages):
    *doc_tables, _ = stages.values()
    assert all(result.schema == stages["input"].schema for result in doc_tables)
    assert all(
        set(to_multiset(result, "row", "size")) == {("row", "size")}
        for result in doc_tables
    )


def test_toxicity_stage_drops_only_toxic_documents_and_null_ids(stages):
    clean_rows = [
        row
        for row in drop_null_ids(texts(stages["input"]))
        if "Zorgwump" not in (row[1] or "")
    ]
    assert sorted(texts(stages["toxicity"]), key=repr) == sorted(clean_rows, key=repr)


def test_line_dedup_removes_duplicate_lines_and_updates_n_chars(stages):
    rows = to_records(stages["line_dedup"])
    assert len(rows) == len(stages["toxicity"])
    assert all(
        row["n_chars"] == len(row["text"]) for row in rows if row["text"] is not None
    )
    changed = set(texts(stages["line_dedup"])) - set(texts(stages["toxicity"]))
    assert changed == {(5, ""), (7, generate_text(70)), (9, generate_text(9))}


def test_near_dedup_keeps_one_document_per_group(stages):
    dropped_ids = to_multiset(stages["line_dedup"], "doc_id") - to_multiset(
        stages["simhash_near_dedup"], "doc_id"
    )
    assert sorted(dropped_ids.elements()) == [(2,), (3,), (5,), (6,), (21,)]


def test_source_mixing_samples_each_retained_document_at_most_twice(stages):
    sample_counts = to_multiset(stages["source_mixing"], "doc_id", "text")
    assert set(sample_counts) <= set(texts(stages["simhash_near_dedup"]))
    assert set(sample_counts.values()) == {1, 2}


def test_packing_includes_every_source_mixing_row(stages):
    assert (
        assert_valid_packing(
            stages["best_fit_packing"], texts(stages["source_mixing"]), 2048
        )
        > 0.98
    )


def test_empty_corpus_produces_no_sequences(spark, tmp_path):
    write_corpus(spark, tmp_path, [], [])
    assert to_records(corpus_pipeline.run(spark, str(tmp_path))) == []


def test_published_token_ids_match_packing_output(spark, corpus, stages, output):
    corpus_pipeline.publish_sequences(spark, corpus, output)
    ids = index_by_key(
        pq.read_table(get_published_path(spark, output, "sequences")),
        "sequence_id",
        "ids",
    )
    chunks = to_records(stages["best_fit_packing"])
    assert sum(map(len, ids.values())) == sum(4 * chunk["length"] for chunk in chunks)
    for chunk in chunks:
        chunk_bytes = ids[chunk["sequence_id"]][4 * chunk["offset"] :][
            : 4 * chunk["length"]
        ]
        assert zlib.crc32(chunk_bytes) == chunk["ids_crc32"]


def test_intermediate_stages_do_not_shuffle_text_of_bucketed_documents(spark, corpus):
    rows = [(n, generate_text(n), "site") for n in range(20)]
    docs = create_literal_df(spark, rows, "doc_id long, text string, source string")
    docs = materialize_in_buckets(docs, "doc_id", get_shuffle_partitions(docs))

    def get_shuffled_columns(plan):
        children = plan.children()
        child_columns = [
            get_shuffled_columns(children.apply(i)) for i in range(children.size())
        ]
        exchange_columns = (
            plan.schema().fieldNames() if plan.nodeName() == "Exchange" else ()
        )
        return set(exchange_columns).union(*child_columns)

    conf_overrides = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with joining_by_buckets(spark), settings(spark, conf_overrides):
        for _, stage in corpus_pipeline.STAGES[1:-1]:
            plan = stage(spark, docs, corpus)._jdf.queryExecution().executedPlan()
            assert get_shuffled_columns(plan) & {"doc_id", "text", "row"} == {"doc_id"}
