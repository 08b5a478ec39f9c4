import inspect

import pyarrow.parquet as pq
import pytest

from lendscope.cli import build_parser, discover_entry_points, main
from tests.support import day, get_published_path, to_records


def test_every_entry_point_is_a_documented_command():
    parser = build_parser()
    for name, function in discover_entry_points().items():
        output_args = (
            ["--output", "out"]
            if "output" in inspect.signature(function).parameters
            else []
        )
        assert (
            parser.parse_args([name, "--data", "tables", *output_args]).function
            is function
        )
        assert function.__doc__


def test_publishing_job_requires_output_option(capsys):
    with pytest.raises(SystemExit):
        build_parser().parse_args("snapshot_export --data d".split())
    assert "required: --output" in capsys.readouterr().err


def test_options_are_parsed_as_parameter_types():
    parse = build_parser().parse_args
    options = "--data d --output o --tables a B --max-rows 5 --no-mask"
    export_args = parse(["snapshot_export", *options.split()])
    assert (export_args.tables, export_args.max_rows) == (["a", "B"], 5)
    assert (export_args.mask, export_args.count_rows) == (False, True)
    report_args = parse(
        "closed_clients_report --data d --report-date 2026-06-16".split()
    )
    assert (report_args.report_date, report_args.region) == (day(1), None)
    with pytest.raises(SystemExit):
        parse("closed_clients_report --data d --report-date tomorrow".split())


def test_result_is_printed_or_published(spark, sample_dir, output, capsys):
    command = ["tax_kind_listing", "--data", sample_dir, "--codes", "20701"]
    main(command)
    assert "20701" in capsys.readouterr().out
    main([*command, "--result", output])
    published_rows = to_records(
        pq.read_table(get_published_path(spark, output, "rows"))
    )
    assert [row["balance_code"] for row in published_rows] == ["20701"]
