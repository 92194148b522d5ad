"""Tests for message validation and routing to tables. The malformed JSON is synthetic."""

import json

import pytest

from tests.support import (
    message,
    get_physical_plan,
    record,
    collect_sorted_rows,
    make_table_df,
)
from tillstar.operators.records import (
    is_written,
    parse_typed_records,
    extract_sales,
    violations,
)
from tillstar.plans.staging import find_rule_violations, build_dead_letters
from tillstar.schema import STAR_TABLE_NAMES
from tillstar.sources.tables import read_table

VALID_PAYLOAD = json.dumps(record())

NON_OBJECT_PAYLOADS = {
    "null": None,
    "blank": " ",
    "json null": "null",
    "array of objects": f"[{VALID_PAYLOAD}]",
    "cut off": VALID_PAYLOAD[:-1],
    "single quotes": VALID_PAYLOAD.replace('"', "'"),
    "trailing comma": VALID_PAYLOAD[:-1] + ",}",
    "comment": VALID_PAYLOAD[:-1] + "/* */}",
    "bare NaN": VALID_PAYLOAD[:-1] + ', "x": NaN}',
    "leading zero": VALID_PAYLOAD[:-1] + ', "x": 01}',
}
MISSING_KEY_CASES = {
    "store key": (record(without=["store_city"], sale_date=""), ["store_city"]),
    "two keys": (record(without=["sale_quantity", "id"]), ["id", "sale_quantity"]),
    "other case": (record(without=["id"], ID="1"), ["id"]),
    "nested key": (record(without=["id"], extra={"id": "1"}), ["id"]),
    "group with an empty id": (
        record(["customer_age"], sale_customer_id=""),
        ["customer_age"],
    ),
}
# Each case is (payload, tables that skip the record, violated rules).
ACCEPTED_CASES = {
    "complete": (VALID_PAYLOAD, [], []),
    "text after the object": (VALID_PAYLOAD + " more", [], []),
    "null value": (record(store_city=None), [], []),
    "bare numbers": (record(id=7, sale_total_price=1.5), [], []),
    "last of a repeated key": (VALID_PAYLOAD[:-1] + ', "id": "0"}', ["fact_sales"], []),
    "absent group": (
        record(["customer_age"], sale_customer_id=None),
        ["dim_customer"],
        [],
    ),
    "missing group id": (
        record(["sale_seller_id", "seller_email"]),
        ["dim_seller"],
        [],
    ),
    "unreadable id": (
        record(sale_product_id="x", product_price="NaN"),
        ["dim_product"],
        [],
    ),
    "no sale id": (record(id="", sale_date=""), ["fact_sales"], []),
    "empty and blank name": (
        record(store_name="", supplier_name=" "),
        ["dim_store"],
        [],
    ),
    "bad product date": (record(product_release_date="x"), [], []),
    "rounds to zero": (record(sale_total_price="-0.004"), [], []),
    "no date": (record(without=["sale_date"]), ["fact_sales"], ["date_missing"]),
    "total too low": (
        record(sale_total_price="-1e10"),
        ["fact_sales"],
        ["total_range"],
    ),
    "rating too high": (
        record(product_rating="99.95"),
        ["dim_product"],
        ["rating_range"],
    ),
    "negative sale": (
        record(sale_quantity="-1", sale_total_price="-0.005"),
        ["fact_sales"],
        ["quantity_negative", "total_negative"],
    ),
}


@pytest.fixture(scope="module")
def records(spark):
    payloads = {
        **NON_OBJECT_PAYLOADS,
        **{
            name: case[0]
            for name, case in {**MISSING_KEY_CASES, **ACCEPTED_CASES}.items()
        },
    }
    messages = [message(0, payload, key=name) for name, payload in payloads.items()]
    return parse_typed_records(make_table_df(spark, "sale_messages", messages))


@pytest.fixture(scope="module")
def outcomes(records):
    routing_exprs = [f"{is_written(table)} AS {table}" for table in STAR_TABLE_NAMES]
    return {
        row.msg_key: row for row in records.selectExpr("*", *routing_exprs).collect()
    }


@pytest.fixture(scope="module")
def dropped(records):
    rows = collect_sorted_rows(
        build_dead_letters(records), "msg_key", "reason", "missing_keys", "msg_value"
    )
    return {name: details for name, *details in rows}


@pytest.fixture(scope="module")
def rules_broken_by(records):
    rows = collect_sorted_rows(violations(records, "msg_key"), "msg_key", "rule")
    return lambda name: [rule for key, rule in rows if key == name]


@pytest.mark.parametrize("name", NON_OBJECT_PAYLOADS)
def test_rejects_malformed_or_non_object_json(outcomes, dropped, rules_broken_by, name):
    assert dropped[name] == ["not_an_object", [], NON_OBJECT_PAYLOADS[name]]
    assert not any(outcomes[name][table] for table in STAR_TABLE_NAMES)
    assert not rules_broken_by(name)


@pytest.mark.parametrize("name", MISSING_KEY_CASES)
def test_missing_key_drops_entire_record(outcomes, dropped, rules_broken_by, name):
    payload, missing_keys = MISSING_KEY_CASES[name]
    assert dropped[name] == ["missing_keys", missing_keys, json.dumps(payload)]
    assert not any(outcomes[name][table] for table in STAR_TABLE_NAMES)
    assert not rules_broken_by(name)


@pytest.mark.parametrize("name", ACCEPTED_CASES)
def test_routes_accepted_records_to_each_table_independently(
    outcomes, rules_broken_by, name
):
    row, (_, skipped_tables, violated_rules) = outcomes[name], ACCEPTED_CASES[name]
    assert row.accepted
    assert [table for table in STAR_TABLE_NAMES if not row[table]] == skipped_tables
    assert rules_broken_by(name) == violated_rules


def test_null_becomes_empty_string_only_when_field_group_is_present(outcomes):
    assert outcomes["null value"].store_city == ""
    row = outcomes["absent group"]
    assert (row.sale_customer_id, row.customer_age, row.customer_email) == (0, 0, None)


def test_parsing_plan_has_single_projection(spark, sample_dir):
    plan = get_physical_plan(
        parse_typed_records(read_table(spark, sample_dir, "sale_messages"))
    )
    assert plan.count(") Project") == 1


def test_filters_do_not_repeat_parsing_or_type_coercion(spark, sample_dir):
    messages_df = read_table(spark, sample_dir, "sale_messages")
    for result_df in (
        extract_sales(messages_df),
        find_rule_violations(parse_typed_records(messages_df)),
    ):
        plan = get_physical_plan(result_df)
        # A single plan node parses the JSON; its second branch runs only on numeric overflow.
        (parse_node,) = [line for line in plan.splitlines() if "from_json" in line]
        assert [
            part.count("from_json") for part in parse_node.split("if (arrays_overlap")
        ] == [1, 1]
        assert "Exchange" not in plan
        assert not any(
            "RLIKE" in line for line in plan.splitlines() if "Condition" in line
        )


def test_unquoted_numbers_parse_as_doubles_and_quoted_values_are_preserved(spark):
    tokens = ["12.50", "1e3", "12345678901.25", "-7", "1e400", "-1E+400"]
    tokens += ['"1e400"', r'"\"Infinity\""']
    payloads = [
        f'{VALID_PAYLOAD[:-1]}, "store_city": {t}, "sale_total_price": {t}}}'
        for t in tokens
    ]
    records = parse_typed_records(
        make_table_df(spark, "sale_messages", map(message, range(8), payloads))
    )
    cities = [
        city for _, city in collect_sorted_rows(records, "msg_offset", "store_city")
    ]
    assert cities[:4] == ["12.5", "1000.0", "1.234567890125E10", "-7"]
    assert cities[4:] == ["Infinity", "-Infinity", "1e400", '"Infinity"']
    out_of_range_df = violations(records, "msg_offset").filter("rule = 'total_range'")
    assert collect_sorted_rows(out_of_range_df, "msg_offset") == [
        (2,),
        (4,),
        (5,),
        (6,),
    ]
