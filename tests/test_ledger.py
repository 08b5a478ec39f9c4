import pytest

from lendscope.jobs.ledger_packets import HEADER_SCHEMA, LedgerPackets
from lendscope.operators.ledger.export_rules import classify_postings
from lendscope.queries import ledger
from lendscope.queries.inputs import read_lookups
from lendscope.sinks.stored import StoredTable
from lendscope.sources.literals import create_literal_df
from lendscope.sources.tables import read_tables
from tests.builders import CHART, posting
from tests.support import day, get_file_mtimes, index_by_key, to_records

EXPECTED_OUTCOMES = {
    ("bank", "loan"): "exported",
    ("digital", "loan"): "exported",
    ("cost", "digital"): "exported",
    ("bank", "cleared"): "excluded",
    ("cleared", "bank"): "exported",
    ("uncoded", "cleared"): "undecided",
    ("uncoded", "loan"): "exported",
    ("transit", "bank"): "exported",
    ("bank", "transit"): "no_rule",
    ("cost", "branch"): "exported",
    ("cost", "bank"): "no_rule",
    ("cost", "nowhere"): "no_rule",
    ("transit", "branch"): "no_rule",
    ("orphan", "loan"): "unmatched",
}
THREE_DAYS = {"first_day": day(0), "last_day": day(2)}


def refresh(spark, data_dir, output):
    result = ledger.ledger_packet_refresh(spark, data_dir, output=output, **THREE_DAYS)
    return index_by_key(result, "packet_date", "outcome", "line_count", "amount")


def invalidate(spark, output, *offsets):
    dates_df = create_literal_df(
        spark, [(day(offset),) for offset in offsets], "packet_date date"
    )
    LedgerPackets(spark, output).invalidate(dates_df)


def test_classify_postings_assigns_one_outcome_per_posting(spark, tables):
    postings = [
        posting(posting_id, 0, *pair)
        for posting_id, pair in enumerate(EXPECTED_OUTCOMES)
    ]
    data_dir = tables(postings=[*postings, posting(99) | {"is_active": None}], **CHART)
    inputs = read_tables(spark, data_dir, "postings", "accounts")
    outcomes = index_by_key(
        classify_postings(*inputs, read_lookups(spark, data_dir)), "posting_id", "fate"
    )
    assert outcomes == {**dict(enumerate(EXPECTED_OUTCOMES.values())), 99: "inactive"}


def test_export_writes_daily_headers_and_overwrites_on_rerun(spark, tables, output):
    initial_dir = tables(
        postings=[posting(1), posting(2), posting(3, 2), posting(4, 3)], **CHART
    )
    lines_df = ledger.ledger_packet_export(
        spark, initial_dir, output=output, user_no=5, **THREE_DAYS
    )
    assert index_by_key(lines_df, "packet_date", "amount", "tax_debit") == {
        day(0): (20, None),
        day(2): (10, None),
    }

    updated_dir = tables(postings=[posting(1, amount=7)], **CHART)
    ledger.ledger_packet_export(
        spark, updated_dir, output=output, user_no=6, **THREE_DAYS
    )
    overview_df = LedgerPackets(spark, output).overview()
    assert index_by_key(
        overview_df, "packet_date", "invalid", "excel_done", "user_no", "amount"
    ) == {
        day(0): (0, 0, 6, 7),
        day(1): (0, 0, 6, 0),
        day(2): (0, 0, 6, 0),
    }


def test_export_writes_nothing_for_reversed_date_range(spark, tables, output):
    data_dir = tables(postings=[posting(1)], **CHART)
    lines_df = ledger.ledger_packet_export(
        spark, data_dir, output=output, first_day=day(1), last_day=day(0)
    )
    assert to_records(lines_df) == []
    assert get_file_mtimes(output) == {}


def test_refresh_rebuilds_invalid_days_and_keeps_valid_ones(spark, tables, output):
    refresh(spark, tables(postings=[posting(n, n) for n in range(3)], **CHART), output)
    invalidate(spark, output, 1, 2)
    updated_dir = tables(
        postings=[posting(0, 0, amount=70), posting(1, 1, amount=80)], **CHART
    )
    assert refresh(spark, updated_dir, output) == {
        day(0): ("keep", 1, 10),
        day(1): ("rebuild", 1, 80),
        day(2): ("rebuild", 0, 0),
    }
    mtimes = get_file_mtimes(output)
    refresh(spark, updated_dir, output)
    assert get_file_mtimes(output) == mtimes


def test_refresh_preserves_other_packet_kinds_and_dates(spark, tables, output):
    headers = LedgerPackets(spark, output).headers
    unrelated_rows = [(day(0), 2, 1, 1, 3), (day(9), 1, 1, 1, 3), (None, 1, 0, 0, 3)]
    headers.replace(
        create_literal_df(
            spark, [*unrelated_rows, (day(1), 1, None, 1, 3)], HEADER_SCHEMA
        )
    )
    outcomes = refresh(spark, tables(**CHART), output)
    assert [outcomes[day(n)][0] for n in range(3)] == ["create", "rebuild", "create"]
    assert set(headers.read().collect()) == {
        *unrelated_rows,
        *((day(n), 1, 0, 0, 7) for n in range(3)),
    }


def test_refresh_recovers_from_interruption_before_header_write(
    spark, tables, output, monkeypatch
):
    data_dir = tables(postings=[posting(1)], **CHART)
    original_replace = StoredTable.replace

    def interrupt_header_write(table, *args):
        if table.path.endswith("headers"):
            raise KeyboardInterrupt
        original_replace(table, *args)

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(StoredTable, "replace", interrupt_header_write)
        refresh(spark, data_dir, output)
    assert to_records(LedgerPackets(spark, output).overview()) == []
    assert refresh(spark, data_dir, output)[day(0)] == ("create", 1, 10)


def test_system_tax_kind_overrides_balance_tax_kind_until_corrected(
    spark, tables, output
):
    kinds = {
        "20202": ("cash.till", 0),
        "20501": ("bank.current", 1),
        "20701": ("bank.digital", 1),
    }
    balance_lookups = [
        {"kind": "balance", "ref_key": b, "tax_kind": k} for b, (_, k) in kinds.items()
    ]
    accounts = [
        {"account_id": int(b), "code": f"{b}810", "system_key": s}
        for b, (s, _) in kinds.items()
    ]

    def write_chart(system_kinds):
        system_lookups = [
            {"kind": "system", "ref_key": code, "code": code, "tax_kind": kind}
            for code, kind in system_kinds.items()
        ]
        return tables(lookups=balance_lookups + system_lookups, accounts=accounts)

    def get_effective_tax_kinds(data_dir):
        result = ledger.effective_tax_kind(spark, data_dir)
        return index_by_key(result, "account_id", "tax_kind", "is_overridden")

    initial_dir = write_chart({code: 0 for code, _ in kinds.values()} | {"other": None})
    assert get_effective_tax_kinds(initial_dir) == {
        20202: (0, False),
        20501: (0, True),
        20701: (0, True),
    }

    correction_df = ledger.tax_kind_correction(spark, initial_dir, output=output)
    assert index_by_key(
        correction_df, "system_key", "changed", "accounts_affected"
    ) == {
        **{code: (True, 1) for code, _ in kinds.values()},
        "other": (False, 0),
    }
    corrected_dir = write_chart(index_by_key(correction_df, "system_key", "tax_kind"))
    assert get_effective_tax_kinds(corrected_dir) == {
        20202: (1, True),
        20501: (1, False),
        20701: (1, False),
    }
    assert not any(
        row["changed"]
        for row in to_records(ledger.tax_kind_correction(spark, corrected_dir))
    )
    rerun_df = ledger.tax_kind_correction(spark, initial_dir, output=output)
    assert not any(row["changed"] for row in to_records(rerun_df))
