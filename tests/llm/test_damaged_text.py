"""Test that operators handle invalid UTF-8 text without failing."""

import pytest
from pyspark.sql.functions import lit

from lendscope.llm import queries
from lendscope.llm.collocations import mine_collocations
from lendscope.llm.divergence import audit_sources
from lendscope.sources.literals import create_literal_df
from tests.support import to_multiset, index_by_key

# Deliberately corrupted text containing an email address. Both are synthetic.
INVALID_UTF8_TEXT = (
    b"write to ann@example.org about \xff\xfe this unreadable \xc3 passage\nshort"
)


@pytest.fixture(scope="module")
def damaged_dir(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("damaged")
    df = create_literal_df(spark, [(1, 1), (2, 1)], "doc_id long, toxic int")
    df = df.withColumns(
        {"text": lit(INVALID_UTF8_TEXT).cast("string"), "source": lit("web")}
    )
    df = df.withColumn("lang", lit("en"))
    for name in ("documents", "labels"):
        df.write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)


@pytest.mark.parametrize(
    ("query", "column", "of_the_copy"),
    [
        (queries.repeated_passages, "n_removed", len(INVALID_UTF8_TEXT)),
        (queries.near_duplicates, "component_id", 1),
        (queries.personal_data, "spans", "email:9:24"),
        (queries.repeated_lines, "n_dropped", 1),
        (queries.exact_duplicates, "keep_id", 1),
        (queries.packed_sequences, "sequence_id", 0),
        (queries.source_mixture, "size", 10),
        (queries.toxicity_scores, "predicted", 1),
        (queries.document_languages, "lang_pred", "en"),
    ],
)
def test_queries_handle_invalid_utf8(spark, damaged_dir, query, column, of_the_copy):
    assert index_by_key(query(spark, damaged_dir), "doc_id", column)[2] == of_the_copy


def test_invalid_bytes_are_counted_as_the_replacement_character(spark, damaged_dir):
    docs = spark.read.parquet(f"{damaged_dir}/documents.parquet")
    phrases = to_multiset(mine_collocations(docs, min_count=2), "phrase")
    assert ("this unreadable \ufffd passage",) in phrases
    book_docs = docs.withColumns({"text": lit("short " * 9), "source": lit("books")})
    assert ("web", "\ufffd") in to_multiset(
        audit_sources(docs.union(book_docs), 2).terms, "source", "term"
    )
