"""Declared schemas of the lender's tables.

Flags are integers that may be 0, 1 or null. Validity intervals are inclusive at both ends. A null
array is treated as empty.
"""

SCHEMAS = {
    # Clients and loan officers. Key: client_id.
    "persons": """
        client_id bigint, full_name string, birth_date date, citizenship string, points int,
        stay_status string, passport_no string, phone string, email string,
        salary decimal(18,2), has_card boolean, note binary, photo binary, passport_scan binary,
        created_at timestamp_ntz, updated_at timestamp_ntz,
        moratoria array<struct<black_kind int, is_active int, valid_from date, valid_to date>>,
        docs array<struct<doc_type string, valid_from date, valid_to date, is_deleted int>>,
        staff array<struct<
            region_code string, valid_from date, valid_to date, status int, is_working int>>
    """,
    # Loan contracts. Key: loan_id.
    "loans": """
        loan_id bigint, contract_no string, country string, folder_id bigint, client_id bigint,
        product_code string, issued_on date, amount decimal(18,2), stop_operation_id bigint,
        is_restructured int, insurance_due decimal(18,2),
        states array<struct<state int, valid_from timestamp_ntz, valid_to date, is_deleted int>>,
        summary_ends array<date>,
        cessions array<struct<packet_date date, status int>>
    """,
    # A loan's borrowers and guarantors, with their credit-bureau events. Key: record_id.
    "participants": """
        record_id bigint, loan_id bigint, client_id bigint, amount_approved decimal(18,2),
        is_reported int,
        queued array<struct<event_type int, event_date date, status int>>
    """,
    # The officer and region assigned to each credit folder. Key: assignment_id.
    "assignments": """
        assignment_id bigint, folder_id bigint, folder_name string, region_code string,
        officer_id bigint, valid_from date, valid_to date, is_deleted int
    """,
    # Outstanding debt per loan as of the report date. Key: loan_id, list_mode, line_no.
    "debt_lines": """
        loan_id bigint, list_mode int, line_no int, due date, principal decimal(18,2),
        interest decimal(18,2), accrued decimal(18,2), fine decimal(18,2), fee decimal(18,2)
    """,
    # The journal of business operations. Key: operation_id.
    "operations": """
        operation_id bigint, parent_id bigint, message_id bigint, loan_id bigint, op_date date,
        op_type int, subtype int, is_deleted int, memo string, account_kind int,
        legacy_id string, account_id bigint,
        splits array<struct<
            split_type int, due date, principal decimal(18,2), interest decimal(18,2),
            member_no int, is_active int>>,
        legacy_postings array<struct<
            debit_key string, credit_key string, amount decimal(18,2), currency string,
            detail string, is_active int>>,
        receipts array<struct<
            receipt_no int, register_kind int, is_return int, is_correction int, status int,
            is_deleted int, entries array<struct<entry_type int, amount decimal(18,2)>>>>
    """,
    # Ledger entries against the unified chart of accounts. Key: posting_id.
    "postings": """
        posting_id bigint, operation_id bigint, posting_date date, entered_at timestamp_ntz,
        is_active int, debit_id bigint, credit_id bigint, detail_id bigint,
        amount decimal(18,2), amount_currency decimal(18,2), tax_debit decimal(18,2),
        tax_credit decimal(18,2)
    """,
    # The unified chart of accounts. Key: account_id.
    "accounts": """
        account_id bigint, code string, title string, system_key string, region_code string,
        common_id bigint
    """,
    # The payment gateway feed. Rows with the same message_id are exact duplicates.
    "gateway_messages": """
        message_id bigint, transaction_id string, received_at timestamp_ntz, request string,
        status int, gateway string, country string, loan_id bigint, amount decimal(18,2),
        payload string
    """,
    # The CDC feed of client contacts. Rows with the same change_id are exact duplicates.
    "contact_changes": """
        change_id bigint, changed_at timestamp_ntz, op string, contact_id bigint,
        client_id bigint, old_phone_id bigint, new_phone_id bigint, contact_kind int,
        is_main int, is_deleted int
    """,
    # System tables and HTML pages of database snapshots.
    # Key: db_id, kind, object_name, field_name.
    "catalog_rows": """
        db_id bigint, kind string, object_name string, field_name string, relation_name string,
        previous_db_id bigint, system_flag int, view_blr binary, source_text string,
        field_source string, field_position int, null_flag int, default_source string,
        description string, field_type int, field_sub_type int, field_length int,
        field_precision int, field_scale int, char_len int, constraint_type string,
        index_name string, const_name_uq string, unique_flag int, foreign_key string
    """,
    # Small lookup tables that do not grow with the portfolio. Key: ref_key.
    "lookups": """
        ref_key string, kind string, code string, title string, is_exported int, tax_kind int,
        account_id bigint, region_code string, currency string, legacy_id string,
        fee_legacy_id string, event_type int, debit_code string, credit_code string,
        packet_date date, packet_kind int, invalid int, excel_done int, user_no int
    """,
    # Per-loan principal and interest accounts in both charts of accounts. Key: loan_id, role.
    "loan_accounts": "loan_id bigint, role string, account_id bigint, legacy_id string",
    # All amounts due over a loan's lifetime, before any payment. Key: loan_id, line_no.
    "opening_debts": """
        loan_id bigint, line_no int, due date, charges decimal(18,2), interest decimal(18,2),
        principal decimal(18,2)
    """,
    # Phone numbers by ID. Key: phone_id.
    "phones": "phone_id bigint, phone_no string",
    # The raw system tables of database snapshots; sys_table identifies each row's source table.
    "sys_rows": """
        db_id bigint, sys_table string, relation_name string, system_flag int, view_blr binary,
        view_source binary, field_name string, field_source string, field_position int,
        null_flag int, default_source binary, description binary, field_type int,
        field_sub_type int, field_length int, field_precision int, field_scale int, char_len int,
        constraint_name string, constraint_type string, index_name string, const_name_uq string,
        unique_flag int, foreign_key string, procedure_name string, procedure_source binary,
        trigger_name string, trigger_source binary
    """,
}

# Binary columns that hold UTF-8 text, by table, for jobs without access to a catalog.
TEXT_BLOBS = {"persons": ("note",)}
