"""A small synthetic test dataset in which almost every row is an edge case.

Keys come from tiny ranges to produce key collisions, timestamp ties and skew (one key holds a
third of the rows).
"""

import json
import random
from datetime import date, timedelta
from decimal import Decimal

from tests.support import to_csv_text, make_fact, message, record
from tillstar.schema import DIMENSIONS, RECORD_FIELDS

TEXTS = [
    "",
    " ",
    None,
    "a",
    "A",
    "a ",
    "é",
    "e\u0301",
    "🐾",
    "\uffee",
    'say "hi"',
    "x,y",
    "c:\\",
]
TEXTS += ["two\n\nlines", "#tag", '""', "null", "\tpad", "{}"]
NAMES = [
    "Paws",
    "paws",
    " Paws  ",
    "Paw s",
    "Paw\t s",
    "Pawz",
    "Päws",
    "Fins 🐟",
    "Fins",
    " ",
    "  ",
]
IDS = [
    "1",
    "1",
    "1",
    "1",
    "2",
    "3",
    "4",
    " 5 ",
    "+6",
    "-7",
    "8.9",
    "0",
    "",
    "x",
    None,
    "9" * 22,
]
INTEGERS = [
    "1",
    "2",
    "2",
    "3",
    "0",
    "12.7",
    "1e1",
    "-1",
    "",
    None,
    "NaN",
    "\t4",
    "99999999999",
]
AMOUNTS = [
    "3.5",
    "3.5",
    "3.50",
    "1.005",
    "20",
    "20",
    "-0.004",
    "-2",
    "99.95",
    "1e12",
    "NaN",
    "$5",
]
DATES = [
    "1/2/2025",
    "1/2/2025",
    " 2/30/2024 ",
    "12/31/2024",
    "7/4/2024",
    "1/1/0001",
    "",
    "x",
    None,
]
MALFORMED_PAYLOADS = [
    None,
    "",
    " ",
    "null",
    "[]",
    "{}",
    "7",
    '{"id": "1"',
    "{'id': '1'}",
    '{"id": "1",}',
]


def generate_edge_case_tables(seed=1):
    rng = random.Random(seed)
    return {
        "sale_messages": _random_messages(rng),
        "export_rows": _random_export_rows(rng),
        "export_files": _random_export_files(rng),
        "fact_sales": _random_facts(rng),
        **{
            dimension.table: _random_dimension_rows(rng, dimension)
            for dimension in DIMENSIONS
        },
    }


def _random_record(rng):
    values_by_type = {"string": TEXTS, "bigint": IDS, "int": INTEGERS, "date": DATES}
    fields = {
        name: rng.choice(values_by_type.get(sql_type, AMOUNTS))
        for name, sql_type in RECORD_FIELDS.items()
        if rng.random() < (0.08 if sql_type == "string" else 0.6)
    }
    for name in ("store_name", "supplier_name"):
        fields[name] = rng.choice([*NAMES, "", None, "New", "new", "New "])
    fields["customer_country"] = rng.choice(
        ["North", "North", "South", "", None, "🐾", "\uffee"]
    )
    return record(**fields)


def _random_messages(rng):
    messages = []
    for offset in range(400):
        fields = {
            **_random_record(rng),
            "_source_file": rng.choice(["a.csv", "b.csv", "", None]),
        }
        if rng.random() < 0.15:
            del fields[rng.choice(list(fields))]
        if rng.random() < 0.1:
            fields[rng.choice(["coupon", "ID", ""])] = rng.choice(
                [1, None, {"id": "9"}]
            )
        payload = json.dumps(fields, ensure_ascii=rng.random() < 0.5)
        bad_payloads = [
            *MALFORMED_PAYLOADS,
            f"[{payload}]",
            f"{payload} more",
            payload[:-1] + ', "id": 7}',
            payload[:-9],
        ]
        if messages:
            bad_payloads += [messages[-1]["msg_value"]] * 8
        value = rng.choice(bad_payloads) if rng.random() < 0.2 else payload
        minute = rng.randrange(200) * 15 + rng.choice([0, 0, 0, 1e-5])
        key = rng.choice(["1", None])
        messages.append(
            message(offset * 2, value, minute, rng.choice([0, 0, 1, 5]), key)
        )
    rng.shuffle(messages)
    return messages


def _random_export_rows(rng):
    rows = [
        {"source_file": f"old ({file_no}).csv", "row_no": row_no, **_random_record(rng)}
        for file_no in range(1, 31)
        for row_no in range(1, 60 if file_no == 9 else rng.randint(2, 5))
    ]
    rows += [
        {
            "source_file": "repeats.csv",
            "row_no": row_no,
            **record(store_name=rng.choice(NAMES)),
        }
        for row_no in range(1, 80)
    ]
    rng.shuffle(rows)
    return rows


def _random_export_files(rng):
    files = {
        "MOCK_DATA empty.csv": "",
        "MOCK_DATA blank.csv": "\r\n\n",
        "MOCK_DATA.csv": "id,x",
    }
    missing_columns = {
        3: "id",
        4: "sale_date",
        5: "sale_customer_id",
        6: "customer_age",
    }
    for file_no in range(1, 13):
        header = rng.sample([*RECORD_FIELDS, "note", "Id"], 51)
        header.remove(missing_columns.get(file_no, "Id"))
        rows = [header]
        for _ in range(rng.randint(1, 15)):
            fields = _random_record(rng)
            row = [fields.get(name) or "" for name in header]
            rows += rng.choice(
                [[row]] * 5 + [[row[:-3]], [[*row, "x"]], [row, [], row], [[""]]]
            )
        text = to_csv_text(rows).replace("\n", rng.choice(["\n", "\r\n"]))
        files[f"MOCK_DATA ({file_no}).csv"] = (
            text.rstrip("\r\n") if file_no % 2 else text
        )
    for name in ("mock_data (1).csv", "MOCK_DATA (1).csv.bak", "MOCK_DATA+é%20.csv"):
        files[name] = files["MOCK_DATA (1).csv"]
    return [{"file_name": name, "content": content} for name, content in files.items()]


def _random_dimension_rows(rng, dimension):
    values_by_type = {
        "string": TEXTS,
        "int": [0, 2, 2, 40, -1, None, 2**31 - 1],
        "date": [
            None,
            date(2024, 6, 1),
            date(2025, 1, 2),
            date(2025, 3, 1),
            date(1, 1, 1),
        ],
    }
    decimals = [None, Decimal("3.5"), Decimal("0"), Decimal("-1.2")]
    rows = []
    for index, key in enumerate([1, 2, 3, 5, -7, 0, 10, 11, 15, 20, 21]):
        row = {
            c: rng.choice(values_by_type.get(t, decimals))
            for c, t in dimension.attributes.items()
        }
        for column in {"country", "category", "pet_type"} & row.keys():
            row[column] = ["North", "North", "South", "North", "", None][index % 6]
        for column in {"name", "first_name", "last_name"} & row.keys():
            row[column] = NAMES[index]
        rows.append({dimension.id: key, **row})
    return rows


def _random_facts(rng):
    ids = [1, 1, 1, 1, 1, 2, 3, 4, 5, -7, 10, 11, 0, None]
    sale_dates = [
        date(2025, 1, 2) - timedelta(n)
        for n in (0, 1, 2, 6, 7, 27, 28, 100, 101, 200, 366)
    ]
    totals = ["3.50", "3.50", "0", "10.50", "10.51", "1.17", "350", "9999999999.99"]
    facts = [
        make_fact(
            3 * i,
            **{dimension.id: rng.choice(ids) for dimension in DIMENSIONS},
            source_sale_id=rng.choice([1, 1, 2, None]),
            sale_date=rng.choice(sale_dates),
            quantity=rng.choice([0, 1, 1, 2, 2, 3]),
            total_price=Decimal(rng.choice(totals)),
        )
        for i in range(900)
    ]
    nullable_ids = [1, None]
    return facts + [
        make_fact(
            5000 + i,
            store_id=rng.choice(nullable_ids),
            supplier_id=rng.choice(nullable_ids),
        )
        for i in range(40)
    ]
