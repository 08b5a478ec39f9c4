"""Test referential integrity of samples and masked copies. All names and keys are synthetic."""

import random
import re
from collections import Counter
from unittest.mock import Mock

import pytest
from pyspark.sql.functions import col

from lendscope.functions.permutations import permuted_id, permuted_text
from lendscope.operators.profiling.joinable_masks import (
    IDENTIFIER_COLUMNS,
    JoinableMasks,
)
from lendscope.operators.profiling.subset import PRESERVED_REFERENCES
from lendscope.plans import closure
from lendscope.queries import snapshot
from lendscope.queries.specs import load_spec_sql
from lendscope.sinks.runs import get_latest_run
from lendscope.sources.literals import create_literal_df
from tests.support import (
    assert_rows,
    to_multiset,
    csv_records,
    get_file_mtimes,
    index_by_key,
    get_published_path,
    to_records,
    run_sql,
    read_table_rows,
)


def test_sample_includes_owned_and_transitively_referenced_rows(spark, tables, output):
    data_dir = tables(
        loans=[
            {"loan_id": 1, "folder_id": 7, "client_id": 1},
            {"loan_id": 2, "folder_id": 8, "client_id": 2, "stop_operation_id": 20},
            {"loan_id": 3, "folder_id": 7, "client_id": 3},
        ],
        operations=[
            {"operation_id": 10, "loan_id": 1, "parent_id": 11},
            {"operation_id": 11, "parent_id": 10, "message_id": 5, "account_id": 404},
            {"operation_id": 20, "loan_id": 2},
            {"operation_id": 21, "loan_id": 2, "parent_id": 20},
        ],
        gateway_messages=[{"message_id": 5, "loan_id": 2}] * 2,
        postings=[
            {"posting_id": 1, "operation_id": 11, "debit_id": 1},
            {"posting_id": 2, "operation_id": 20, "debit_id": 3},
        ],
        accounts=[{"account_id": n, "common_id": 3 - n} for n in (1, 2, 3)],
        debt_lines=[
            {"loan_id": n, "line_no": line_no} for n in (1, 2) for line_no in (1, 2, 3)
        ],
        assignments=[
            {"assignment_id": n, "folder_id": n, "officer_id": n} for n in (7, 8)
        ],
        persons=[{"client_id": n, "full_name": "Ann Example"} for n in (1, 2, 3, 7, 8)],
    )
    assert_rows(
        snapshot.consistent_sample_export(spark, data_dir, output=output, seeds=[1]),
        ("loans", 1, "seed", 1),
        ("debt_lines", 1, "owned", 3),
        ("operations", 10, "owned", 1),
        ("operations", 11, "owned", 1),
        ("postings", 1, "owned", 1),
        ("assignments", 7, "owned", 1),
        ("gateway_messages", 5, "referenced", 2),
        ("loans", 2, "referenced", 1),
        ("operations", 20, "referenced", 1),
        *(("accounts", n, "referenced", 1) for n in (1, 2)),
        *(("persons", n, "referenced", 1) for n in (1, 2, 7)),
    )
    persons = csv_records(get_published_path(spark, output, "data/persons"))
    assert {row["full_name"] for row in persons} == {"********"}


def test_sampling_preserves_referential_integrity(spark, sample_dir, output):
    snapshot.consistent_sample_export(spark, sample_dir, output=output)

    def read_exported_ids(table, column):
        rows = csv_records(get_published_path(spark, output, f"data/{table}"))
        return {int(row[column]) for row in rows if row[column]}

    for table, column, target, key in PRESERVED_REFERENCES:
        existing_ids = {row[key] for row in read_table_rows(sample_dir, target)}
        assert (
            read_exported_ids(table, column) & existing_ids
            <= read_exported_ids(target, key)
            < existing_ids
        )


@pytest.mark.parametrize(("downward", "start"), [(True, 0), (False, 300)])
def test_closure_of_long_chain_converges_in_few_iterations(
    spark, monkeypatch, downward, start
):
    materialize_spy = Mock(wraps=closure.materialize_counting)
    monkeypatch.setattr(closure, "materialize_counting", materialize_spy)
    edges_df = spark.range(300).selectExpr("id + 1 AS child", "id AS parent")
    seed_df = create_literal_df(spark, [("t", start)], "kind string, id bigint")
    reachable_df = closure.find_newly_reachable(
        seed_df, [closure.EdgeSet("t", "t", edges_df)], downward=downward
    )
    assert_rows(reachable_df, *(("t", n) for n in range(301) if n != start))
    assert (
        sum(
            call.args[0].columns == closure.MEMBER_KEY
            for call in materialize_spy.call_args_list
        )
        < 15
    )


def test_rejects_malformed_reference(spark, odd_dir):
    with pytest.raises(ValueError, match="table.column=target.key"):
        snapshot.consistent_sample_export(
            spark, odd_dir, references=["loans.client_id"]
        )


def get_masks(spark, values, data_type, mask_fn, secret="one"):
    df = create_literal_df(spark, zip(values), f"value {data_type}").repartition(4)
    return index_by_key(
        df.withColumn("mask", mask_fn(col("value"), secret)), "value", "mask"
    )


def hamming_distance(first, second):
    return sum(a != b for a, b in zip(str(first), str(second), strict=True))


def test_id_permutation_preserves_sign_and_length(spark):
    small_ids = range(-999, 10_000)
    boundary_ids = {
        sign * (10**n + d) for sign in (1, -1) for n in range(5, 19) for d in (-1, 0)
    }
    boundary_ids |= {2**63 - 1, 1 - 2**63, -(2**63)}
    consecutive_ids = range(109_000_000_000, 109_000_001_000)
    masks = get_masks(
        spark,
        [None, *small_ids, *boundary_ids, *consecutive_ids],
        "bigint",
        permuted_id,
    )
    assert masks.pop(None) is None
    assert sorted(masks[n] for n in small_ids) == list(small_ids)
    assert len(set(masks.values())) == len(masks)
    assert all(
        (n > 0, len(str(n))) == (mask > 0, len(str(mask))) for n, mask in masks.items()
    )
    assert (
        min(hamming_distance(masks[n], masks[n + 1]) for n in consecutive_ids[:-1]) > 3
    )
    other_key_masks = get_masks(spark, consecutive_ids, "bigint", permuted_id, "two")
    assert all(other_key_masks[n] != masks[n] != n for n in consecutive_ids)


def get_format_pattern(text):
    for char_class in ("0-9", "a-z", "A-Z", "а-яё", "А-ЯЁ"):
        text = re.sub(f"[{char_class}]", char_class[0], text)
    return text


def test_text_permutation_preserves_format(spark):
    letters = "абвгдеёжзийклмнопрстуфхцчшщъыьэюя"
    short_texts = [f"{letter}-{digit}" for letter in letters for digit in range(10)]
    rng = random.Random(0)
    prefixes = {
        "".join(rng.choices("09azAZаёяАЁЯ@.é😀 \n", k=9)) + "123456" for _ in range(200)
    }
    similar_texts = [prefix + suffix for prefix in prefixes for suffix in "ab-+"]
    texts = [None, "", "é ", "7", "x" * 5000, *short_texts, *similar_texts]
    masks = get_masks(spark, texts, "string", permuted_text)
    assert (masks.pop(None), masks[""], masks["é "]) == (None, "", "é ")
    assert sorted(masks[text] for text in short_texts) == sorted(short_texts)
    assert len(set(masks.values())) == len(masks)
    assert all(
        get_format_pattern(text) == get_format_pattern(mask)
        for text, mask in masks.items()
    )
    assert (
        min(
            hamming_distance(masks[a], masks[b])
            for a, b in zip(similar_texts[::2], similar_texts[1::2])
        )
        > 2
    )
    other_key_masks = get_masks(spark, similar_texts, "string", permuted_text, "two")
    assert all(other_key_masks[text] != masks[text] != text for text in similar_texts)


def test_identifiers_are_masked_consistently_in_free_text_and_columns(spark):
    identifiers = [
        "ann.b@mail.invalid",
        "+000 (555) 010-00-01",
        "ZZ 0048592",
        "(000) 3865582",
        "7" * 20,
    ]
    masks = get_masks(spark, identifiers, "string", permuted_text)
    template = "{}, тел. {}; <ID>{}</ID>\n{} доб. 2 & счёт={}"
    non_sensitive_texts = [
        None,
        "",
        "paid 1500.00 on 2026-06-15 10:30",
        "R01/00003440",
        "a." * 50_000,
    ]
    texts = [template.format(*identifiers), *non_sensitive_texts]
    rows = [
        (i, text, text and text.encode(), identifiers[1])
        for i, text in enumerate(texts)
    ]
    df = create_literal_df(
        spark, rows, "at int, `a.memo` string, note binary, phone string"
    )
    masked_texts = [template.format(*map(masks.get, identifiers)), *non_sensitive_texts]
    for in_free_text, expected in ((True, masked_texts), (False, texts)):
        masked_df = JoinableMasks("one", in_free_text=in_free_text).copy(df, ["note"])
        assert_rows(
            masked_df,
            *(
                (i, text, text, masks[identifiers[1]])
                for i, text in enumerate(expected)
            ),
        )


def test_masked_copy_preserves_joins_and_does_not_leak_secret_key(
    spark, sample_dir, output
):
    mappings = snapshot.joinable_masked_copy(
        spark, sample_dir, output=output, key="made-up secret"
    )
    mappings, masked_dir = mappings.toArrow(), get_latest_run(spark, output).path

    def count_values(data_dir, table, column):
        values = (row[column] for row in read_table_rows(data_dir, table))
        return Counter(str(value) for value in values if value is not None)

    def count_joined_rows(data_dir, *join_keys):
        left, right = (
            count_values(data_dir, *join_key.split(".")) for join_key in join_keys
        )
        return sum(count * right[value] for value, count in left.items())

    columns = to_multiset(mappings, "table_name", "column_name")
    assert len(columns) == 16 and {column for _, column in columns} == set(
        IDENTIFIER_COLUMNS
    )
    for data_dir, value_column in ((sample_dir, "original"), (masked_dir, "masked")):
        assert to_multiset(
            mappings, "table_name", "column_name", value_column, "row_count"
        ) == Counter(
            (*column, *entry)
            for column in columns
            for entry in count_values(data_dir, *column).items()
        )
    for key_pair in (
        "loans.client_id persons.client_id",
        "postings.debit_id accounts.account_id",
    ):
        assert (
            count_joined_rows(masked_dir, *key_pair.split())
            == count_joined_rows(sample_dir, *key_pair.split())
            > 0
        )
    assert all(
        row["original"] != row["masked"]
        for row in to_records(mappings)
        if row["masked"].strip()
    )

    persons = read_table_rows(masked_dir, "persons")
    assert "staff" not in persons[0] and {row["salary"] for row in persons} <= {0, None}
    assert not [
        path
        for path in get_file_mtimes(output)
        if b"made-up secret" in path.read_bytes()
    ]


def test_masked_sample_selects_same_rows_and_preserves_joins(spark, sample_dir, output):
    unmasked_rows = to_multiset(
        run_sql(sample_dir, load_spec_sql("consistent_sample_export"))
    )
    masks = get_masks(spark, {row[1] for row in unmasked_rows}, "bigint", permuted_id)
    masked_id_tables = ("loans", "debt_lines", "persons", "accounts")
    assert_rows(
        snapshot.masked_consistent_sample(spark, sample_dir, output=output, key="one"),
        *(
            (name, masks[n] if name in masked_id_tables else n, *rest)
            for name, n, *rest in unmasked_rows
        ),
    )
    client_by_loan = {
        row["loan_id"]: row["client_id"] for row in read_table_rows(sample_dir, "loans")
    }
    exported_loans = csv_records(get_published_path(spark, output, "data/loans"))
    assert {(row["loan_id"], row["client_id"]) for row in exported_loans} >= {
        (str(masks[n]), str(masks[client_by_loan[n]]))
        for name, n, *_ in unmasked_rows
        if name == "loans" and client_by_loan[n] in masks
    }
    with pytest.raises(ValueError, match="assignments.officer_id"):
        snapshot.masked_consistent_sample(spark, sample_dir, columns=["client_id"])


def test_masked_copy_rejects_unsupported_column_type(spark, odd_dir):
    with pytest.raises(TypeError, match="birth_date"):
        snapshot.joinable_masked_copy(spark, odd_dir, columns=["BIRTH_DATE"])
