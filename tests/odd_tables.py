"""Small random tables that enforce only the documented key constraints.

Values are low-cardinality, so ties, duplicates, orphaned foreign keys, boundary dates and nulls
are common. All names, payloads and source texts are synthetic.
"""

import random
from datetime import datetime

from tests.support import MAX_DATE, day, make_timestamp, money

ACCOUNT_CODES = (
    "20701001",
    "20701002",
    "20501001",
    "20202001",
    "71702001",
    "71702002",
    "48801",
    "207",
)
SYSTEM_CODES = (
    "bank.current bank.special bank.digital gateways.cleared cash.till loans.principal "
    "loans.interest income.fines other.suspense"
).split()
LEGACY_KEYS = [f"L{n}" for n in range(1, 17)]
TABLES = (
    "T1",
    "T2",
    "T3",
    "T4",
    "T5",
    "T6",
    "T7",
    "T8",
    "t1",
    "ЗАЁМ",
    "UX$A",
    "T1_LOG",
)
PROCEDURES = (
    "HP_A hp_a HP_B GET_C CARDX ИТОГ X_1 X_2 X_3 X_4 x_5 Y_1 Y_2 _Z FROM".split()
)
FIELDS = "ID A_LEFT a_right _LEFT _RIGHT B_OBJECT_KIND ДАТА Updated_At PAY_DATE СЧЁТ СУММЫ".split()


class _RowGenerator:
    def __init__(self, seed):
        self.random = random.Random(seed)

    def one(self, *choices):
        """Return a random choice, or occasionally null."""
        return None if self.random.random() < 0.06 else self.random.choice(choices)

    def id(self, max_id):
        """Return a nullable ID up to or slightly above ``max_id``, skewed towards ID 1."""
        return 1 if self.random.random() < 0.15 else self.one(*range(1, max_id + 3))

    def flag(self, common_value):
        return self.one(*[common_value] * 8, 1 - common_value, 2)

    def amount(self):
        return money(self.one(0, 25, 100, 100, 100, -25, "0.01", "74.99"))

    def date(self):
        return self.one(*map(day, (-200, -30, -1, 0, 1, 9, 10, 11, 19, 20, 21)))

    def time(self):
        # The first timestamp falls in a daylight saving time gap in some time zones.
        timestamps = (
            datetime(2026, 3, 8, 2, 30),
            make_timestamp(-40),
            make_timestamp(0),
            make_timestamp(0, 1),
            make_timestamp(1, 5),
        )
        return self.random.choice(timestamps)

    def several(self, factory, max_size=3):
        return self.one([factory() for _ in range(self.random.randint(0, max_size))])

    def interval(self):
        return {
            "valid_from": self.one(day(-90), day(-90), day(-9), day(0), day(1)),
            "valid_to": self.one(day(-1), day(0), MAX_DATE, MAX_DATE, MAX_DATE),
            "is_deleted": self.flag(0),
        }

    def with_copies(self, rows):
        rows += self.random.choices(rows, k=len(rows) // 4) + rows[:1] * 20
        self.random.shuffle(rows)
        return rows

    def person(self, client_id):
        def make_staff_record():
            employment_flags = {"status": self.flag(1), "is_working": self.flag(1)}
            return {
                "region_code": self.one("HQ", "R1"),
                **employment_flags,
                **self.interval(),
            }

        return {
            "client_id": client_id,
            "full_name": self.one("", " ", "Name", "Имя подлиннее 📎"),
            "birth_date": self.date(),
            "citizenship": self.one("RU", "KG", ""),
            "points": self.one(400, 600, 800, -5),
            "stay_status": self.one("", " ", "Left"),
            "phone": self.one("", "000"),
            "salary": self.amount(),
            "has_card": self.one(True, False),
            "note": self.one(
                b"", b"a|b;\n", b"\xff\xfe x \xe2\x82", "ж".encode() * 301
            ),
            "photo": self.one(b"", b"\x00\x01"),
            "passport_scan": self.one(b"", b"\x01"),
            "created_at": self.one(self.time()),
            "updated_at": self.one(self.time()),
            "moratoria": self.several(
                lambda: {
                    "black_kind": self.one(1, 2),
                    "is_active": self.flag(1),
                    **self.interval(),
                }
            ),
            "docs": self.several(
                lambda: {
                    "doc_type": self.one("deport_document", "visa"),
                    **self.interval(),
                }
            ),
            "staff": self.several(make_staff_record, 8),
        }

    def loan(self, loan_id):
        def make_state():
            valid_from = self.one(
                make_timestamp(-90),
                make_timestamp(-90),
                make_timestamp(0),
                make_timestamp(0, 12),
                make_timestamp(15, 1),
            )
            # Only some loans are ever active, so that some clients have only closed loans.
            state_code = self.one(1, 1, 2) if loan_id % 4 == 0 else self.one(0, 2, 2)
            return {"state": state_code, **self.interval(), "valid_from": valid_from}

        return {
            "loan_id": loan_id,
            "contract_no": self.one("", f" №{loan_id} "),
            "country": self.one("RU", "RU", "KZ", "KG", "KG", "TJ", "ru"),
            "folder_id": self.id(80),
            "client_id": self.id(60),
            "product_code": self.one(
                "a.IPF.b", "a.ipf.ignore_insurance.", "a.Partner_Pack.b", "a"
            ),
            "issued_on": self.date(),
            "amount": self.amount(),
            "stop_operation_id": self.one(None, self.id(300)),
            "is_restructured": self.one(0, 1),
            "insurance_due": self.amount(),
            "states": self.several(make_state, 4),
            "summary_ends": self.several(self.date, 6),
            "cessions": self.several(
                lambda: {"packet_date": self.date(), "status": self.flag(1)}
            ),
        }

    def participant(self, record_id):
        def make_event():
            return {
                "event_type": self.one(4, 5),
                "event_date": self.date(),
                "status": self.flag(0),
            }

        return {
            "record_id": record_id,
            "loan_id": self.id(200),
            "client_id": self.id(60),
            "amount_approved": self.amount(),
            "is_reported": self.flag(1),
            "queued": self.several(make_event),
        }

    def assignment(self, assignment_id):
        return {
            "assignment_id": assignment_id,
            "folder_id": self.id(80),
            "folder_name": self.one(f"F{assignment_id}"),
            "region_code": self.one("HQ", "R1"),
            "officer_id": self.id(60),
            **self.interval(),
        }

    def debt_lines(self):
        keys = {
            (self.id(200) or 1, self.flag(n % 2) or 0, n % 9 - 2) for n in range(1200)
        }
        amount_columns = ("principal", "interest", "accrued", "fine", "fee")
        return [
            {
                "loan_id": loan_id,
                "list_mode": list_mode,
                "line_no": line_no,
                "due": self.date(),
            }
            | {column: self.amount() for column in amount_columns}
            for loan_id, list_mode, line_no in sorted(keys)
        ]

    def operation(self, op_id):
        def make_split():
            return {
                "split_type": self.one(2, 6, 7),
                "due": self.date(),
                "principal": money(self.one(-100, -100, 25)),
                "interest": money(self.one(-25, 0, 100)),
                "member_no": self.flag(0),
                "is_active": self.flag(1),
            }

        def make_legacy_posting():
            return {
                "debit_key": self.one("L1", "L1", "L2", "L5", "S1", ""),
                "credit_key": self.one(*LEGACY_KEYS),
                "amount": self.amount(),
                "is_active": self.flag(1),
            }

        def make_receipt():
            return {
                "register_kind": self.flag(1),
                **{
                    name: self.flag(0)
                    for name in ("is_return", "is_correction", "is_deleted")
                },
                "entries": self.several(
                    lambda: {"entry_type": 1, "amount": self.amount()}
                ),
            }

        return {
            "operation_id": op_id,
            "parent_id": self.one(
                None, None, op_id, op_id - 1, op_id - 1, op_id + 1, self.id(300)
            ),
            "message_id": self.one(None, self.id(200), op_id // 2),
            "loan_id": self.id(200),
            "op_date": self.date(),
            "op_type": self.one(2, 2, 3),
            "subtype": self.one(2, 2, 36),
            "is_deleted": self.flag(0),
            "memo": self.one("", " ", 'a;"b"', "x\ny", "x\r\n", "\r", "\\", "null"),
            "account_kind": self.one(None, 2, 2, 3),
            "legacy_id": self.one("L1", "L3", "L4", "S1"),
            "account_id": self.id(30),
            "splits": self.several(make_split),
            "legacy_postings": self.several(make_legacy_posting, 2),
            "receipts": self.several(make_receipt, 2),
        }

    def posting(self, posting_id):
        amount_columns = ("amount", "amount_currency", "tax_debit", "tax_credit")
        return {
            "posting_id": posting_id,
            "operation_id": self.id(300),
            "posting_date": self.date(),
            "entered_at": self.time(),
            "is_active": self.flag(1),
            "debit_id": self.id(30),
            "credit_id": self.id(30),
            "detail_id": self.one(1, 2),
            **{column: self.amount() for column in amount_columns},
        }

    def account(self, n):
        return {
            "account_id": n,
            "code": self.one(*ACCOUNT_CODES),
            "title": self.one("Account"),
            "system_key": (
                f"S{n}" if n < 11 else self.one("S1", "S2", "S4", "S10", "S99", "L1")
            ),
            "region_code": self.one("HQ", "R1"),
            "common_id": self.one(1, 2, 3),
        }

    def payload(self):
        fields = [
            (
                "MNT_PAYMENT_METHOD",
                self.random.choice(("cr", "cr", " CR ", "card", "", "a=b\n")),
            ),
            (
                "MNT_FEE",
                self.random.choice(
                    ("-25", "-25.0", " -1.50 ", "-1,50", "2", "", "-1\n")
                ),
            ),
            self.random.choice(
                (("X_MNT_FEE", "9"), ("MNT_FEE", "-7"), ("mnt_fee", "8"))
            ),
        ]
        self.random.shuffle(fields)
        xml = "<R>" + "".join(f"<{key}>{value}</{key}>" for key, value in fields)
        query_string = "&".join(f"{key}={value}" for key, value in fields)
        return self.one(xml, xml[:-5], query_string, query_string, " " + xml)

    def message(self, message_id):
        return {
            "message_id": message_id,
            "transaction_id": self.one(
                "1", str(message_id), str(message_id), str(message_id // 4)
            ),
            "received_at": self.time(),
            "request": self.one("pay", "pay", "pay", "check"),
            "status": self.flag(1),
            "gateway": self.one(
                "gate_a", "gate_a", "gate_b", "gate_c", "kiosk", "GATE_A", "S1"
            ),
            "country": self.one("RU", "RU", "KZ"),
            "loan_id": self.id(200),
            "amount": self.amount(),
            "payload": self.payload(),
        }

    def contact_change(self, change_id):
        return {
            "change_id": change_id,
            "changed_at": self.time(),
            "op": self.random.choice("IIUUUDX"),
            "contact_id": self.id(60) or 1,
            "client_id": self.id(60),
            "old_phone_id": self.one(None, 1, 2),
            "new_phone_id": self.one(None, 1, 2, 3),
            "contact_kind": self.flag(0),
            "is_main": self.flag(1),
            "is_deleted": self.flag(0),
        }

    def lookups(self):
        def make_row(kind, key, **columns):
            return {"kind": kind, "ref_key": key, **columns}

        for n, code in enumerate([*SYSTEM_CODES, None], 1):
            flags = {
                "is_exported": self.one(0, 0, 0, 1),
                "tax_kind": self.one(None, 0, 1, 2),
            }
            yield make_row("system", f"S{n}", code=code, **flags)
        for code in ("207", "20701", "20501", "20202", "71702"):
            yield make_row(
                "balance",
                code,
                title=self.one("Balance"),
                tax_kind=self.one(0, 1, 2, 3),
            )
        legacy_codes = ("57-03/1", "57-03/1", "52-03/8", "52-03/9")
        for n, key in enumerate(LEGACY_KEYS):
            attrs = {
                "region_code": "R1" if n % 4 == 3 else "HQ",
                "currency": self.one("810"),
            }
            account_id = n + 1 if n < 12 else self.one(None, 99)
            yield make_row(
                "legacy",
                key,
                code=self.one(legacy_codes[n % 4]),
                account_id=account_id,
                **attrs,
            )
        yield make_row(
            "gateway", "gate_a", title="A", legacy_id="L3", fee_legacy_id="L5"
        )
        yield make_row("gateway", "gate_b", title=" ", legacy_id="L4", fee_legacy_id="")
        yield make_row(
            "gateway", "gate_c", title="", legacy_id="L4", fee_legacy_id="L5"
        )
        yield make_row("gateway", "kiosk", title="K", legacy_id="L16")
        yield make_row(
            "enum", "E1", title="bureau_event", code="1.9 contact", event_type=4
        )
        yield make_row("enum", "E2", title="bureau_event", code="11.9", event_type=5)
        yield make_row("enum", "E3", title="letter", code="1.9", event_type=6)
        for n in range(6):
            debit = self.one(*ACCOUNT_CODES)
            credit = self.one(*ACCOUNT_CODES)
            yield make_row("export_pair", f"X{n}", debit_code=debit, credit_code=credit)
        for n, prefix in enumerate(("717", "7170", None)):
            yield make_row(
                "export_prefix", f"Y{n}", debit_code=prefix, credit_code="20"
            )
        for n in range(16):
            state = {
                "invalid": self.one(0, 0, 1),
                "excel_done": self.one(0, 1),
                "user_no": n,
            }
            yield make_row(
                "packet",
                f"P{n}",
                packet_date=self.date(),
                packet_kind=self.flag(1),
                **state,
            )

    def loan_accounts(self):
        for loan_id in range(1, 203):
            for role in self.random.sample(
                ("principal", "interest", "other"), 2 + loan_id % 2
            ):
                accounts = {
                    "account_id": self.id(30),
                    "legacy_id": self.one(*LEGACY_KEYS, "L0"),
                }
                if loan_id % 4 == 1:
                    accounts = {
                        "account_id": len(role),
                        "legacy_id": LEGACY_KEYS[len(role)],
                    }
                yield {"loan_id": loan_id, "role": role, **accounts}

    def opening_debts(self):
        for loan_id in range(1, 203):
            for line_no in range(12 if loan_id == 1 else self.random.randrange(4)):
                amounts = {
                    name: self.amount() for name in ("charges", "interest", "principal")
                }
                yield {
                    "loan_id": loan_id,
                    "line_no": line_no,
                    "due": self.date(),
                    **amounts,
                }

    def padded(self, name):
        return name and self.random.choice(
            ("", "", " ")
        ) + name + " " * self.random.randint(0, 3)

    def source(self):
        def make_statement():
            procedure = self.random.choice(PROCEDURES)
            table = self.random.choice(TABLES)
            return self.random.choice(
                (
                    f"execute\n procedure {procedure.lower()}",
                    f"FROM {procedure}\t(1)",
                    f"from {procedure}, {table} join {procedure}(2)",
                    f"xfrom {procedure}( reexecute procedure {procedure}$",
                    f"-- {table.lower()} Rev. 4 rev_ 5 TASK-220",
                )
            )

        return self.one(
            " ".join(make_statement() for _ in range(self.random.randint(0, 6)))
        )

    def page(self):
        kinds = (
            ("Table", TABLES),
            (" procedure ", PROCEDURES),
            ("FUNCTION", ("f:1", "g", "")),
        )
        kind, names = self.random.choice(kinds)
        name = self.random.choice(names)
        html = (
            f"<H1>{self.one(f'{kind}: <i>{name}</i> ', f'{kind}:{name}') or 'No colon'}</h1>"
            f"{self.random.choice(('', '<p></p>', '<P> a &amp;lt; <b>b</b> </p><p>2</p>'))}"
            '<tr class="in"><td> <b>a</b> </td><TD>T&lt;</TD></tr><TR CLASS="OUT"><td>b</td></tr>'
            '<tr class="in"></tr><tr class="in"><code>inline</code>'
            f'<pre class="x">\n<code>{self.source()}</code> </pre>'
            f"<code><pre>{self.source()} &lt;</pre></code>"
        )
        return self.one(html, html, html, html[: self.random.randrange(len(html))])

    def snapshot(self, db_id):
        def make_row(kind, name, **columns):
            for column in (
                "field_name",
                "relation_name",
                "index_name",
                "const_name_uq",
            ):
                columns[column] = self.padded(columns.get(column))
            return {
                "db_id": db_id,
                "kind": kind,
                "object_name": self.padded(name),
                **columns,
            }

        def sample(names, fraction):
            return [name for name in names if self.random.random() < fraction]

        yield make_row("snapshot", "FIRST", previous_db_id=db_id - 1 or None)
        yield make_row("snapshot", "AGAIN", previous_db_id=self.one(db_id - 1, 1, 9))
        for n in range(24):
            size_columns = ("field_length", "field_precision", "char_len")
            yield make_row(
                "field",
                f"D{n}",
                field_type=self.one(7, 8, 16, 12, 12, 35, 13, 14, 37, 261, 27, 99),
                field_sub_type=self.one(None, 0, 1, 2, -3),
                field_scale=self.one(0, -2),
                **{column: self.one(None, 0, 10) for column in size_columns},
            )
        for table in sample(TABLES, 0.95):
            view = self.one(*[None] * 8, b"")
            yield make_row(
                "relation",
                table,
                system_flag=self.flag(0),
                view_blr=view,
                source_text="v",
            )
            for field in sample((*FIELDS, None), 0.5):
                yield make_row(
                    "relation_field",
                    table,
                    field_name=field,
                    field_source=self.padded(
                        self.one(f"D{self.random.randrange(26)}", "D1")
                    ),
                    field_position=self.one(0, 1, 2),
                    null_flag=self.flag(0),
                    description=self.one("see t1, заём or T2x", "none"),
                )
        for n in range(40):
            kind = (
                "PRIMARY KEY"
                if n < len(TABLES)
                else self.one(*["FOREIGN KEY"] * 6, "CHECK")
            )
            table = TABLES[n] if n < len(TABLES) else self.one(*TABLES)
            index_name = self.one(f"I{n}")
            attrs = {"relation_name": table, "index_name": index_name}
            yield make_row("constraint", f"C{n}", constraint_type=kind, **attrs)
            yield make_row("ref_constraint", f"C{n}", const_name_uq=f"C{self.id(12)}")
            flags = {"unique_flag": self.one(0, 1, 2), "system_flag": self.flag(0)}
            foreign_key = self.one(None, None, "")
            yield make_row(
                "index", f"I{n}", relation_name=table, foreign_key=foreign_key, **flags
            )
            for field in sample(("ID", "ДАТА", "b", None), 0.4):
                yield make_row(
                    "segment", f"I{n}", field_name=field, field_position=self.one(0, 1)
                )
        for name in sample(PROCEDURES, 0.95):
            yield make_row("procedure", name, source_text=self.source())
        for name in ("KEPT ", f"MOVED_{db_id}"):
            text = (
                "begin select a, b from t into :a, :b; suspend; end"
                + " -- again" * db_id
            )
            yield {
                "db_id": db_id,
                "kind": "procedure",
                "object_name": name,
                "source_text": text,
            }
        for name in sample(PROCEDURES, 0.6):
            text = self.one("", " ", "a b", "a\r\n\tb ", "A b")
            table = self.one(*TABLES)
            attrs = {"relation_name": table, "system_flag": self.flag(0)}
            yield make_row("trigger", name, source_text=text, **attrs)
        for n in range(60 if db_id > 1 else 0):
            yield make_row("page", f"p{n}.html", source_text=self.page())


def generate_edge_case_tables(seed):
    generator = _RowGenerator(seed)

    def generate_rows(row_factory, count):
        return [row_factory(n) for n in range(1, count + 1)]

    return {
        "persons": generate_rows(generator.person, 60),
        "loans": generate_rows(generator.loan, 200),
        "participants": generate_rows(generator.participant, 400),
        "assignments": generate_rows(generator.assignment, 600),
        "debt_lines": generator.debt_lines(),
        "operations": generate_rows(generator.operation, 300),
        "postings": generate_rows(generator.posting, 600),
        "accounts": generate_rows(generator.account, 30),
        "gateway_messages": generator.with_copies(
            generate_rows(generator.message, 200)
        ),
        "contact_changes": generator.with_copies(
            generate_rows(generator.contact_change, 150)
        ),
        "catalog_rows": [
            row for db_id in (1, 2, 3) for row in generator.snapshot(db_id)
        ],
        "lookups": list(generator.lookups()),
        "loan_accounts": list(generator.loan_accounts()),
        "opening_debts": list(generator.opening_debts()),
        "phones": [
            {"phone_id": n, "phone_no": generator.one("", "+0 555 0100")}
            for n in range(3)
        ],
    }
