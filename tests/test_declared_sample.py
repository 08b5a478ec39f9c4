"""Tests for sampling along declared foreign keys. All names, numbers and keys are synthetic."""

from collections import Counter, defaultdict

import pytest

from lendscope.jobs.declarations import read_constraints
from lendscope.operators.profiling.declared_subset import ForeignKey
from lendscope.queries import snapshot
from lendscope.sources.tables import TableFolder
from tests.support import (
    assert_rows,
    csv_records,
    index_by_key,
    get_published_path,
    read_table_rows,
)
from tests.test_database import create_database

BRANCHES_SQL = """
    CREATE TABLE person (passport CHAR(12) PRIMARY KEY, badge CHAR(2) FOR BIT DATA NOT NULL UNIQUE,
        guardian CHAR(12) REFERENCES person, remark VARCHAR(60));
    CREATE TABLE deal (branch VARCHAR(3), nr NUMERIC(9), holder CHAR(12) REFERENCES person,
        PRIMARY KEY (branch, nr));
    CREATE TABLE visit (deal_nr NUMERIC(9), deal_branch VARCHAR(3),
        host CHAR(2) FOR BIT DATA REFERENCES person (badge),
        FOREIGN KEY (deal_branch, deal_nr) REFERENCES deal);
    CREATE TABLE pet (owner CHAR(12) REFERENCES person);
    INSERT INTO person VALUES ('ZZ 0000001', X'0001', 'ZZ 0000002', 'ward of ZZ 0000002'),
        ('ZZ 0000002', X'0002', 'ZZ 0000001', NULL), ('ZZ 0000003', X'00FF', NULL, NULL),
        ('ZZ 0000004', X'00FE', 'ZZ 0000001', NULL);
    INSERT INTO deal VALUES ('A', 11, 'ZZ 0000001'), ('A1', 1, 'ZZ 0000004'),
        ('B', 11, 'ZZ 0000001');
    INSERT INTO visit VALUES (11, 'A', X'00FF'), (11, 'A', X'00FF'), (11, 'A', NULL),
        (1, 'A1', X'00FE'), (11, 'B', X'00FE'), (11, NULL, X'00FE');
    INSERT INTO pet VALUES ('ZZ 0000001')
"""


def test_masked_sample_preserves_composite_text_and_binary_foreign_keys(spark, output):
    url = create_database(spark, *BRANCHES_SQL.split(";"))
    manifest = snapshot.declared_sample_export(
        spark, url, output=output, key="one", seed_table="DEAL", where="branch = 'A'"
    )
    assert_rows(
        manifest, ("DEAL", 1, 0, 0, 1), ("VISIT", 0, 3, 0, 3), ("PERSON", 0, 0, 3, 3)
    )

    table_dirs = sorted(get_published_path(spark, output, "data").iterdir())
    (deal,), persons, visits = map(csv_records, table_dirs)
    holder, guardian, host = sorted(persons, key=lambda row: row["BADGE"])
    assert deal["HOLDER"] == holder["PASSPORT"] == guardian["GUARDIAN"]
    assert holder["GUARDIAN"] == guardian["PASSPORT"]
    assert holder["REMARK"] == f"ward of {guardian['PASSPORT']}"
    assert "ZZ 000000" not in repr([deal, persons, visits])
    assert {(row["DEAL_BRANCH"], row["DEAL_NR"]) for row in visits} == {
        ("A", deal["NR"])
    }
    assert {row["HOST"] for row in visits} == {host["BADGE"], ""}


def reference_sample(rows_by_table, foreign_keys, seeds):
    """Return each sampled row's inclusion reason, keyed by (table name, row index)."""
    parents = defaultdict(set)
    children = defaultdict(set)
    for table, columns, target, target_columns in foreign_keys:
        parents_by_key = defaultdict(list)
        for index, row in enumerate(rows_by_table[target]):
            parents_by_key[tuple(map(row.get, target_columns))].append((target, index))
        for index, row in enumerate(rows_by_table[table]):
            values = tuple(map(row.get, columns))
            for parent in () if None in values else parents_by_key[values]:
                parents[table, index].add(parent)
                children[parent].add((table, index))
    reasons = dict.fromkeys(seeds, "seed")
    for reason, adjacency in (("owned", children), ("referenced", parents)):
        while frontier := {
            row for visited in reasons for row in adjacency[visited]
        } - set(reasons):
            reasons |= dict.fromkeys(frontier, reason)
    return reasons


def test_folder_sample_using_catalog_keys_matches_reference_implementation(
    spark, sample_dir, output
):
    foreign_keys = read_constraints(TableFolder(spark, sample_dir)).foreign_keys
    assert (
        ForeignKey("participants", ("loan_id",), "loans", ("loan_id",)) in foreign_keys
    )
    table_names = {name for fk in foreign_keys for name in (fk.table, fk.target)}
    rows_by_table = {name: read_table_rows(sample_dir, name) for name in table_names}
    seeds = [
        ("loans", index)
        for index, row in enumerate(rows_by_table["loans"])
        if row["loan_id"] % 7 == 0
    ]
    counts = defaultdict(Counter)
    for (table, _), reason in reference_sample(
        rows_by_table, foreign_keys, seeds
    ).items():
        counts[table][reason] += 1
    assert_rows(
        snapshot.declared_sample_export(
            spark, sample_dir, output=output, where="loan_id % 7 = 0"
        ),
        *(
            (t, n["seed"], n["owned"], n["referenced"], n.total())
            for t, n in counts.items()
        ),
    )


def test_samples_fraction_of_seed_table_when_no_keys_are_declared(spark, tables):
    data_dir = tables(phones=[{"phone_id": n} for n in range(1000)])
    manifest = snapshot.declared_sample_export(
        spark, data_dir, seed_table="phones", one_in=4
    )
    assert index_by_key(manifest, "table_name", "rows_written") == {
        "phones": pytest.approx(250, abs=50)
    }
