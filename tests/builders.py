"""Row builders and data shared by test modules. All codes, numbers and payloads are synthetic."""

from tests.support import day, make_timestamp, money

SYSTEMS = {
    "bank": ("bank.current", 0),
    "cleared": ("gateways.cleared", 1),
    "plain": ("other", 0),
    "flagged": ("loans", 1),
    "uncoded": (None, 0),
}
ACCOUNTS = {
    "bank": ("20501A", "bank", "HQ"),
    "branch": ("20501B", "plain", "R1"),
    "nowhere": ("20501C", "plain", None),
    "cleared": ("47422", "cleared", "HQ"),
    "digital": ("20701A", "plain", "HQ"),
    "cost": ("71702A", "plain", "HQ"),
    "transit": ("20209A", "plain", "HQ"),
    "loan": ("48801", "flagged", "R1"),
    "uncoded": ("99", "uncoded", "HQ"),
    "orphan": ("20701B", "missing", "HQ"),
}
IDS = {name: account_id for account_id, name in enumerate(ACCOUNTS)}
CHART = {
    "accounts": [
        {
            "account_id": IDS[n],
            "common_id": IDS[n],
            "code": c,
            "system_key": s,
            "region_code": r,
        }
        for n, (c, s, r) in ACCOUNTS.items()
    ],
    "lookups": [
        *(
            {"kind": "system", "ref_key": key, "code": code, "is_exported": is_exported}
            for key, (code, is_exported) in SYSTEMS.items()
        ),
        {
            "kind": "export_pair",
            "ref_key": "X",
            "debit_code": "20209A",
            "credit_code": "20501A",
        },
        {
            "kind": "export_prefix",
            "ref_key": "Y",
            "debit_code": "717",
            "credit_code": "20501",
        },
    ],
}


def posting(posting_id, day_offset=0, debit="bank", credit="loan", amount=10):
    return {
        "posting_id": posting_id,
        "posting_date": day(day_offset),
        "entered_at": make_timestamp(day_offset),
        "is_active": 1,
        "debit_id": IDS[debit],
        "credit_id": IDS[credit],
        "amount": money(amount),
    }


DIGITAL = "MNT_PAYMENT_METHOD= CR &MNT_FEE=-2.00"
CARD = "MNT_PAYMENT_METHOD=card&MNT_FEE=-1.50"


def make_legacy_lookup(key, code, **columns):
    defaults = {"region_code": "HQ", "currency": "810"}
    return {"kind": "legacy", "ref_key": key, "code": code, **defaults, **columns}


def make_gateway_lookup(key, title="Gateway", fee_key="FEE"):
    accounts = {"legacy_id": "USUAL", "fee_legacy_id": fee_key}
    return {"kind": "gateway", "ref_key": key, "title": title, **accounts}


LOOKUPS = [
    make_gateway_lookup("gate_a"),
    make_gateway_lookup("gate_b"),
    make_gateway_lookup("kiosk", fee_key=""),
    make_gateway_lookup("unnamed", title=""),
    make_legacy_lookup("A_BRANCH", "57-03/1", region_code="R1"),
    make_legacy_lookup("DIGITAL", "57-03/1"),
    make_legacy_lookup("DIGITAL_TOO", "57-03/1"),
    make_legacy_lookup("PARTNER", "52-03/8"),
    {"kind": "system", "ref_key": "S", "tax_kind": 1},
]
LOANS = [
    {"loan_id": 1, "product_code": "a.b"},
    {"loan_id": 2, "product_code": "a.PARTNER_PACK.b"},
]


def message(message_id, payload=CARD, **columns):
    return {
        "message_id": message_id,
        "transaction_id": f"t{message_id}",
        "received_at": make_timestamp(0),
        "request": "pay",
        "status": 1,
        "gateway": "gate_a",
        "country": "RU",
        "loan_id": 1,
        "amount": money(100),
        "payload": payload,
        **columns,
    }


def make_contact_change(change_id, client_id=1, op="U", old=1, new=2, **columns):
    return {
        "change_id": change_id,
        "changed_at": make_timestamp(0, 9),
        "op": op,
        "contact_id": client_id,
        "client_id": client_id,
        "old_phone_id": old,
        "new_phone_id": new,
        "contact_kind": 0,
        "is_main": 1,
        "is_deleted": 0,
        **columns,
    }


def make_late_repayment(operation_id, loan_id, days_late):
    amounts = {"principal": money(-1), "interest": money(0)}
    split = {
        "split_type": 2,
        "due": day(-days_late),
        "member_no": 0,
        "is_active": 1,
        **amounts,
    }
    return {
        "operation_id": operation_id,
        "loan_id": loan_id,
        "op_date": day(0),
        "splits": [split],
    }
