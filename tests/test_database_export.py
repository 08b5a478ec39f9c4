"""Tests for catalog capture and full database export, using synthetic raw system tables."""

from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.errors import PySparkException

from lendscope.jobs.capture import stored_catalog
from lendscope.queries import catalog, snapshot
from lendscope.sinks.runs import get_latest_run
from lendscope.sources.tables import TableFolder
from tests.support import (
    append_parquet_file,
    assert_rows,
    to_multiset,
    csv_records,
    index_by_key,
    get_published_path,
    to_records,
    read_table_rows,
)
from tests.test_snapshot import SENSITIVE_COLUMNS


def make_system_row(kind, db_id=1, **columns):
    return {"db_id": db_id, "sys_table": f"sys_{kind}", **columns}


def non_null_values(result):
    """Return the rows as dicts without null values, sorted deterministically."""
    rows = (
        {name: v for name, v in row.items() if v is not None}
        for row in to_records(result)
    )
    return sorted(rows, key=lambda row: (row["db_id"], row["kind"], str(row)))


def test_capture_trims_decodes_merges_and_quarantines_conflicts(spark, tables, output):
    raw_rows = [
        make_system_row(
            "relation", relation_name=" t ", view_blr=b"\xff", view_source=b" a\xff "
        ),
        make_system_row("field", field_name="D ", field_type=8),
        make_system_row("field", field_name="D", field_type=8, relation_name="STRAY"),
        make_system_row(
            "constraint",
            constraint_name="C",
            relation_name="  ",
            constraint_type="CHECK ",
        ),
        make_system_row("procedure", procedure_name="P", procedure_source=b"one"),
        make_system_row("procedure", procedure_name="P ", procedure_source=b"one "),
        make_system_row("trigger", relation_name="T"),
        make_system_row("index ", db_id=2, index_name="I"),
    ]
    first_db = {"db_id": 1}
    assert non_null_values(
        catalog.catalog_capture(spark, tables(sys_rows=raw_rows), output=output)
    ) == [
        dict(
            first_db,
            kind="constraint",
            object_name="C",
            relation_name="",
            constraint_type="CHECK",
        ),
        dict(first_db, kind="field", object_name="D", field_type=8),
        dict(
            first_db,
            kind="relation",
            object_name="t",
            view_blr=b"\xff",
            source_text=" a\ufffd ",
        ),
        dict(first_db, kind="snapshot", object_name="1"),
        dict(db_id=2, kind="snapshot", object_name="2"),
    ]
    quarantined = pq.read_table(get_published_path(spark, output, "set_aside"))
    assert to_multiset(quarantined, "kind") == {("procedure",): 2, ("trigger",): 1}

    recapture_dir = tables(sys_rows=[make_system_row("index", index_name="NEW")])
    files_before = set(stored_catalog(spark, output).read().inputFiles())
    replaced = catalog.catalog_capture(spark, recapture_dir, output=output)
    (unchanged_file,) = files_before & set(replaced.inputFiles())
    assert to_multiset(spark.read.parquet(unchanged_file), "db_id") == {(2,): 1}
    assert sorted(to_multiset(replaced, "db_id", "object_name")) == [
        (1, "1"),
        (1, "NEW"),
        (2, "2"),
    ]

    new_db_dir = tables(sys_rows=[make_system_row("index", db_id=1025, index_name="I")])
    extended = catalog.catalog_capture(spark, new_db_dir, output=output)
    assert to_multiset(extended, "db_id") == {(1,): 2, (2,): 1, (1025,): 2}


def make_blob_field_row(db_id, field_name, field_source):
    columns = {
        "relation_name": "Persons ",
        "field_name": field_name,
        "field_source": field_source,
    }
    return make_system_row("relation_field", db_id, **columns)


DATABASES = {
    "sys_rows": [
        *(
            make_system_row("relation", db_id, relation_name="Persons")
            for db_id in (1, 2)
        ),
        *(
            make_system_row("relation", relation_name=name)
            for name in ("ACCOUNTS", "OTHER")
        ),
        make_system_row(
            "relation", relation_name="LOANS", view_blr=b"", view_source=b"select"
        ),
        make_system_row("field", field_name="TEXT", field_type=261, field_sub_type=1),
        make_system_row("field", field_name="BYTES", field_type=261, field_sub_type=0),
        make_blob_field_row(1, "PHOTO", "TEXT"),
        make_blob_field_row(1, "NOTE", "BYTES"),
        make_blob_field_row(2, "PHOTO", "TEXT"),
    ],
    "persons": [
        dict(client_id=n, phone="555", note=b"ab", photo=b"text") for n in range(3)
    ],
}


def test_single_run_exports_metadata_and_samples_rendered_by_catalog_type(
    spark, tables, output
):
    data_dir = tables(**DATABASES)
    # Deliberately write a corrupt Parquet file with synthetic content.
    Path(data_dir, "accounts.parquet", "damaged.parquet").write_text(
        "not a Parquet file"
    )
    manifest = snapshot.database_export(spark, data_dir, output=output, max_rows=2)
    masked_columns = tuple(SENSITIVE_COLUMNS)
    assert_rows(
        manifest,
        (1, "Persons", "TABLE", 2, (), 0, 0, ("photo",), masked_columns, 2, 3),
        (2, "Persons", "TABLE", 0, (), 0, 0, (), masked_columns, 2, 3),
        (1, "ACCOUNTS", "TABLE", 0, (), 0, 0, (), ("account_id",), 0, None),
        (1, "OTHER", "TABLE", 0, (), 0, 0, None, None, None, None),
        (1, "LOANS", "VIEW", 0, (), 0, 0, None, None, None, None),
    )
    published_manifest = pq.read_table(
        get_published_path(spark, output, "manifest"), filters=[("rows_total", "=", 3)]
    )
    for db_id, sample_folder in index_by_key(
        published_manifest, "db_id", "sample_folder"
    ).items():
        first_row = csv_records(get_published_path(spark, output, sample_folder))[0]
        assert (first_row["phone"], first_row["note"]) == (
            "***",
            "<BLOB BINARY, 2 bytes>",
        )
        assert first_row["photo"] == {1: "text", 2: "<BLOB BINARY, 4 bytes>"}[db_id]
    (counts_file,) = get_published_path(spark, output, "row_counts").glob("*.csv")
    assert counts_file.read_text().splitlines() == ["accounts\t", "persons\t3"]
    report = "".join(
        p.read_text()
        for p in get_published_path(spark, output, "report").glob("*/*.txt")
    )
    assert "## Table OTHER" in report and "## View LOANS" in report
    sources = pq.read_table(get_published_path(spark, output, "sources"))
    assert to_multiset(sources, "source_text") == {("select",): 1}


def test_sample_is_exported_when_row_count_fails(spark, tables, output, monkeypatch):
    def raise_timeout(*_):
        raise PySparkException("the count timed out")

    monkeypatch.setattr(TableFolder, "row_count", raise_timeout)
    data_dir = tables(**DATABASES)
    manifest = snapshot.snapshot_export(
        spark, data_dir, output=output, tables=["persons"]
    )
    assert_rows(manifest, ("persons", 3, None, False, "the count timed out"))


def test_sample_data_export_matches_standalone_jobs(spark, sample_dir, output):
    manifest = snapshot.database_export(spark, sample_dir, output=output).toArrow()
    metadata = catalog.metadata_export(spark, get_latest_run(spark, output).path)
    assert to_multiset(manifest, *metadata.columns) == to_multiset(metadata)
    tables_with_data = manifest.drop_null()
    sample_stats = index_by_key(
        tables_with_data, "relation_name", "rows_written", "rows_total", "text_blobs"
    )
    row_counts = {
        name: len(read_table_rows(sample_dir, name)) for name in snapshot.DATA_TABLES
    }
    assert sample_stats == {
        name.upper(): (min(total, 1000), total, ["note"] if name == "persons" else [])
        for name, total in row_counts.items()
    }


def test_custom_database_is_exported_and_dumped_using_its_own_catalog(
    spark, tmp_path, output
):
    notes = {
        "body": [b"a", b"b", b"c"],
        "page": [2, 1, 2],
        "book": [1, 2, 2],
        "scan": [b"?"] * 3,
    }
    pq.write_table(pa.table(notes), tmp_path / "notes.parquet")
    relation = {"relation_name": "NOTES "}
    primary_key = {"index_name": "PK", "constraint_type": "PRIMARY KEY"}
    raw_rows = [
        make_system_row("relation", **relation),
        make_system_row("relation", db_id=0, **relation),
        make_system_row(
            "relation_field", **relation, field_name="BODY", field_source="MEMO"
        ),
        make_system_row("field", field_name="MEMO", field_type=261, field_sub_type=1),
        make_system_row("constraint", **relation, **primary_key, constraint_name="PK"),
        make_system_row(
            "segment", index_name="PK", field_name="PAGE", field_position=1
        ),
        make_system_row(
            "segment", index_name="PK", field_name="BOOK", field_position=0
        ),
    ]
    append_parquet_file(tmp_path, "sys_rows", raw_rows)
    data_dir = str(tmp_path)

    dump = snapshot.freshest_rows_dump(spark, data_dir).where(
        "table_name = 'notes' AND seq > 0"
    )
    expected_lines = ["book DESC (key)", "c|2|2|<BLOB>", "b|1|2|<BLOB>", "a|2|1|<BLOB>"]
    assert index_by_key(dump, "seq", "row_text") == dict(enumerate(expected_lines, 1))
    for export in (snapshot.snapshot_export, snapshot.database_export):
        export(spark, data_dir, output=output)
        sample_folder = max(get_published_path(spark, output, "data").glob("notes*"))
        assert sorted(row["body"] for row in csv_records(sample_folder)) == [
            "a",
            "b",
            "c",
        ]
