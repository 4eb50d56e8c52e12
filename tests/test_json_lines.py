"""Tests for strict parsing of JSON Lines exports. The malformed lines are synthetic."""

from __future__ import annotations

import json
import random

import pytest

from tallyhouse.model import EVENTS, PRODUCTS, SESSIONS, TICKETS
from tallyhouse.plans.loader import Loader
from tallyhouse.plans.replication import replicate_sessions_from_json
from tallyhouse.quality.lines import (
    REJECTED_LINES,
    json_field_profile,
    json_lines_quarantine,
)
from tallyhouse.sources.json_lines import parse_documents
from tests.results import rows
from tests.shop import MARCH, at, make_line, session, make_user


@pytest.fixture
def parse(frame):
    """Return a helper that parses JSON bodies for a collection and collects one column."""

    def parse_column(collection, bodies: list, column: str) -> list:
        lines_df = frame(
            "ingest_seq bigint, scan_date date, collection string, body string",
            [(n, MARCH, collection.name, body) for n, body in enumerate(bodies)],
        )
        documents_df = parse_documents(lines_df, collection)
        return [value for _, value in rows(documents_df, "ingest_seq", column)]

    return parse_column


def test_body_must_be_a_single_valid_json_object(parse):
    non_objects = [None, "", " ", "null", "17", '"{}"', "[{}]"]
    truncated_or_trailing = [
        "{",
        '{"a": 1',
        "{} x",
        "{}{}",
        "{},{}",
        "{},1]",
        "{}]",
        "{},",
        "{}\x00",
    ]
    nonstandard = [
        "{'a': 1}",
        "{a: 1}",
        '{"a": NaN}',
        '{"a": 01}',
        '{"a": 1,}',
        '{"a": "\t"}',
        "{/**/}",
    ]
    bodies = [*non_objects, *truncated_or_trailing, *nonstandard]
    assert parse(EVENTS, bodies, "defect") == ["not_an_object"] * len(bodies)


def test_validation_matches_python_json_parser_on_fuzzed_lines(parse):
    rng = random.Random(11)
    valid_body = (
        r'{"a": [1, -2.5e+3, true, null, {}], "b\u00e9": {"c": "x\n\"é"}, "": 0}'
    )

    def make_fuzzed_body() -> str:
        characters = list(valid_body)
        for _ in range(rng.randint(1, 2)):
            start = rng.randrange(len(valid_body) + 1)
            alphabet = '{}[]",:\\/ \t\n\x0b\ufeff01.e-+ux'
            characters[start : start + rng.randrange(3)] = rng.sample(
                alphabet, start % 3
            )
        return "".join(characters)

    def get_expected_defect(body: str) -> str | None:
        try:
            return None if isinstance(json.loads(body), dict) else "not_an_object"
        except ValueError:
            return "not_an_object"

    bodies = [make_fuzzed_body() for _ in range(20_000)]
    defects = parse(EVENTS, bodies, "defect")
    assert [
        body
        for body, defect in zip(bodies, defects)
        if defect != get_expected_defect(body)
    ] == []
    assert defects.count(None) > 1_000


def test_accepts_whitespace_nulls_and_unknown_fields(parse):
    bodies = [
        " \t{ }\r\n",
        '{"event_id": null, "details": null}',
        '{"Event_id": 1, "details": {"page": null, "extra": [1e999]}}',
        '{"event_id": 1, "event_id": "the last value counts"}',
    ]
    assert parse(EVENTS, bodies, "defect") == [None] * len(bodies)


@pytest.mark.parametrize(
    "collection, field, values",
    [
        (EVENTS, "event_id", [17, 1.5, True, ["a"], {}]),
        (EVENTS, "details", ["{}", [], 0, {"page": 404}, {"user_id": ["u1"]}]),
        (PRODUCTS, "price", ["9.99", True, [1]]),
        (
            SESSIONS,
            "actions",
            ["login", "[]", {}, [1], ["login", ["logout"]], [None, False]],
        ),
        (
            TICKETS,
            "messages",
            [{}, ["hi"], [{"sender": 1}], [None, {"timestamp": "soon"}]],
        ),
    ],
    ids=["text", "struct", "number", "list", "list of structs"],
)
def test_rejects_type_mismatches_without_coercion(parse, collection, field, values):
    bodies = [json.dumps({field: value}) for value in values]
    assert parse(collection, bodies, "defect") == ["wrong_type"] * len(values)


def test_timestamps_require_time_zone_and_parse_as_instants(parse):
    noon_utc = [
        "T12:00:00Z",
        "T12:00:00.000Z",
        "T17:30:00+05:30",
        "T07:00:00-0500",
        "T15:00+03",
    ]
    invalid = [
        "",
        "T12:00:00",
        " 12:00:00Z",
        "T25:00:00Z",
        "T12:00:00Z\n",
        "T12:00:00+25:00",
    ]
    timestamps = [
        *(f"2024-02-29{suffix}" for suffix in noon_utc + invalid),
        "2023-02-29T12:00:00Z",
        1709208000,
    ]
    actual = parse(
        EVENTS, [json.dumps({"timestamp": ts}) for ts in timestamps], "timestamp"
    )
    assert actual == [at("2024-02-29 12:00")] * len(noon_utc) + [None] * (
        len(invalid) + 2
    )


def test_strings_are_unescaped_and_otherwise_unchanged(parse):
    texts = ["", " a ", "null", "17", "Анна 😀", '"\\\t']
    assert (
        parse(EVENTS, [json.dumps({"event_id": text}) for text in texts], "event_id")
        == texts
    )


def test_invalid_lines_are_quarantined_with_raw_body_and_not_loaded(
    spark, shop, warehouse
):
    lines = [
        make_line("user_sessions", session("good")),
        make_line("user_sessions", '{"session_id": "cut'),
        make_line("user_sessions", session("mistyped", device="mobile")),
        make_line("user_sessions", session("nobody", user_id=None)),
    ]
    shop.scan(MARCH, export_lines=lines)

    loaded_df = replicate_sessions_from_json(spark, shop.path, warehouse.path)
    assert rows(loaded_df, "session_id") == [("good",)]
    assert dict(rows(Loader(warehouse, SESSIONS).quarantined(), "body", "reasons")) == {
        lines[1]["body"]: (("body", "not_an_object"),),
        lines[2]["body"]: (("body", "wrong_type"),),
        lines[3]["body"]: (("user_id", "required"),),
    }


def test_rejected_lines_are_deduplicated_and_report_first_reason(
    spark, shop, warehouse
):
    duplicate_lines = [make_line("users", '{"name": 1}', ingest_seq=99)] * 2
    other_lines = [
        make_line("Users", "{"),
        *(make_line("users", body) for body in (make_user("u1"), "[", "{}")),
    ]
    json_lines_quarantine(
        spark,
        shop.scan(MARCH, export_lines=duplicate_lines + other_lines).path,
        warehouse.path,
    )
    assert rows(warehouse.read(REJECTED_LINES), "reason", "body", "deliveries") == [
        ("missing_field", "{}", 1),
        ("not_an_object", "[", 1),
        ("unknown_collection", "{", 1),
        ("wrong_type", '{"name": 1}', 2),
    ]


def test_field_profile_distinguishes_null_from_missing_and_counts_documents_once(
    spark, shop
):
    bodies = [
        "{}",
        '{"a": null}',
        '{"a": {"b": 1, "c": {"d": 1}}, "a.b": 2}',
        '{"A": [{"b": 1}]}',
    ]
    shop.scan(MARCH, export_lines=[make_line("notes", body) for body in bodies])
    assert rows(json_field_profile(spark, shop.path).drop("collection")) == [
        ("A", "array", 1, 3),
        ("a", "null", 1, 2),
        ("a", "object", 1, 2),
        ("a.b", "number", 1, 3),
        ("a.c", "object", 1, 3),
    ]
