import random
from collections import Counter
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from lendscope.sinks.csv_files import read_csv, write_csv
from lendscope.sinks.runs import get_latest_run, new_run, publish
from lendscope.sinks.stored import StoredTable
from lendscope.sources.files import Location
from lendscope.sources.literals import create_literal_df
from lendscope.sources.scratch import create_scratch_folder
from lendscope.sources.tables import TableFolder
from tests.support import (
    append_parquet_file,
    to_multiset,
    csv_records,
    day,
    get_file_mtimes,
    money,
    settings,
)

KEY_VALUE_SCHEMA = "k int, v bigint"


def test_csv_preserves_special_characters_for_spark_and_python_readers(spark, output):
    rng = random.Random(0)
    fragments = (
        '"',
        ";",
        "\n",
        "\r",
        "\r\n",
        "\\",
        " ",
        "\t",
        "#",
        "null",
        "ж",
        "📎",
        "'",
    )
    texts = ["".join(rng.choices(fragments, k=rng.randint(1, 5))) for _ in range(500)]
    rows = list(
        zip([*texts, "x" * 100_000], range(501), reversed([*texts, "y"]), strict=True)
    )
    df = create_literal_df(spark, rows, "`a;b` string, n int, c string").repartition(3)
    write_csv(df, output)
    assert to_multiset(read_csv(spark, output, df.schema)) == Counter(rows)
    python_rows = [(row["a;b"], int(row["n"]), row["c"]) for row in csv_records(output)]
    assert Counter(python_rows) == Counter(rows)


def test_csv_output_matches_expected_bytes(spark, output):
    rows = [(None, day(0), 'say "a"\n'), (money("1.50"), None, " ")]
    write_csv(
        create_literal_df(spark, rows, "a decimal(9,2), b date, c string").coalesce(1),
        output,
    )
    (csv_file,) = Path(output).glob("*.csv")
    assert csv_file.read_bytes() == b'a;b;c\r\n;2026-06-15;"say ""a""\n"\r\n1.50;; \r\n'


def test_csv_writes_header_when_empty_and_preserves_blank_single_column_rows(
    spark, output
):
    write_csv(create_literal_df(spark, [], KEY_VALUE_SCHEMA), f"{output}/none")
    assert (
        b"".join(path.read_bytes() for path in Path(output).glob("none/*.csv"))
        == b"k;v\r\n"
    )
    write_csv(
        create_literal_df(spark, [(None,), (" ",), ("a",)], "text string"),
        f"{output}/one",
    )
    round_trip_df = read_csv(spark, f"{output}/one", "text string")
    assert to_multiset(round_trip_df) == Counter([(None,), (" ",), ("a",)])


def test_first_rows_limits_files_scanned(spark, tmp_path):
    folder = tmp_path / "with space"
    for file_index in range(12):
        append_parquet_file(
            folder, "accounts", [{"account_id": 2 * file_index + n} for n in (0, 1)]
        )
    source = TableFolder(spark, str(folder))
    limited_df = source.first_rows("accounts", 5)
    assert (limited_df.distinct().count(), len(limited_df.inputFiles())) == (5, 8)
    assert source.first_rows("accounts", 100).count() == 24


def test_interrupted_run_keeps_previous_run_as_latest(spark, output):
    df = create_literal_df(spark, [(1, 1)], KEY_VALUE_SCHEMA)
    publish(df, output, "rows")
    first_run = get_latest_run(spark, output)
    original_mtimes = get_file_mtimes(output)
    with pytest.raises(KeyboardInterrupt), new_run(spark, output):
        raise KeyboardInterrupt
    assert get_latest_run(spark, output) == first_run
    assert publish(df.limit(0), output, "rows", split_by="k").collect() == []
    assert get_latest_run(spark, output).name == "run-000000003"
    assert original_mtimes.items() <= get_file_mtimes(output).items()


def test_stored_table_replaces_partitions_without_affecting_existing_readers(
    spark, output
):
    table = StoredTable(spark, output, KEY_VALUE_SCHEMA, col("k"))
    original_rows = [(1, 10), (2, 20), (3, 30), (None, 40)]
    table.replace(create_literal_df(spark, original_rows, KEY_VALUE_SCHEMA))
    snapshot_df = table.read()
    table.replace(create_literal_df(spark, [(1, 11)], KEY_VALUE_SCHEMA), [1, 2])
    assert to_multiset(table.read()) == Counter([(1, 11), (3, 30), (None, 40)])
    assert to_multiset(table.read([3, 9])) == Counter([(3, 30)])
    assert to_multiset(snapshot_df) == Counter(original_rows)
    assert table.superseded_runs() == []


def test_stored_table_compacts_appends_and_reports_superseded_runs(spark, output):
    table = StoredTable(spark, output, KEY_VALUE_SCHEMA, max_runs=2)
    for value in (1, 2, 2, 3):
        table.append(
            table.without_stored(
                create_literal_df(spark, [(value, value)], KEY_VALUE_SCHEMA), ["k"]
            )
        )
    assert to_multiset(table.read()) == Counter([(1, 1), (2, 2), (3, 3)])
    assert len(table.read().inputFiles()) == 1
    assert len(table.superseded_runs()) == 4


@pytest.mark.parametrize("max_runs", [1, 2])
def test_batch_append_is_idempotent_and_detects_lost_checkpoint(
    spark, output, max_runs
):
    def sum_by_key(df):
        return df.groupBy("k").agg(F.sum("v").alias("v"))

    table = StoredTable(spark, output, KEY_VALUE_SCHEMA, col("k"), sum_by_key, max_runs)

    def append_batch(batch_id):
        table.append(
            create_literal_df(spark, [(1, 2), (1, 3)], KEY_VALUE_SCHEMA), batch_id
        )

    for batch_id in (0, 1, 1):
        append_batch(batch_id)
    assert table.read().collect() == [(1, 10)]
    assert len(table.read().inputFiles()) == max_runs
    with pytest.raises(RuntimeError, match="checkpoint"):
        append_batch(0)


def test_scratch_folder_is_created_in_shared_checkpoint_dir(spark, tmp_path):
    allow_core_conf_changes = {
        "spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"
    }
    with settings(spark, allow_core_conf_changes), settings(
        spark, {"spark.checkpoint.dir": str(tmp_path)}
    ):
        assert Path(create_scratch_folder(spark)).parent == tmp_path


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_folder(SimpleNamespace(conf={}, sparkContext=spark_context))


def test_directory_listing_preserves_special_characters_in_names(spark, tmp_path):
    names = ["a, b", "part=100%25", "two\nlines", "счёт"]
    assert Location(spark, str(tmp_path)).children() == []
    for name in names:
        (tmp_path / name).mkdir()
    assert Location(spark, str(tmp_path)).children() == names
    assert Location(spark, str(tmp_path / "absent")).children() == []
