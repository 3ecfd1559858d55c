"""Tests for decoding, cleansing and validation. The invalid request bodies are synthetic."""

import json
from datetime import date

import pytest
from pyspark.sql.functions import col, lit

from gatehouse.functions.text import ascii_upper
from gatehouse.functions.violations import format_violation_codes
from gatehouse.operators.cleanse import clean_text, normalize_records
from gatehouse.operators.decode import ingest_records
from gatehouse.operators.outbox import canonical_json
from gatehouse.operators.screen import (
    failure_envelope,
    is_accepted,
    normalize_applications,
    screen_applications,
)
from gatehouse.operators.validate import (
    parse_documents,
    validate_date_bounds,
    validate_structure,
)
from gatehouse.records.application import APPLICATION_FIELDS
from gatehouse.records.rules import FieldRule, load_rules, with_strict_end_anchor
from gatehouse.records.shape import Date, ObjectField, TextField, get_leaf_strings
from gatehouse.sources.tables import read_table
from tests.builders import MISSING, START_TIME, body, create_df, collect_sorted_rows

FIELD_CASES = [
    ("/forename", 7, "decode", "type"),
    ("/forename", None, "decode", "type"),
    ("/forename", MISSING, "decode", "required"),
    ("/forename", " \t", "contract", "minLength"),
    ("/forename", "A" * 27, "contract", "maxLength"),
    ("/forename", "  " + "𠮷" * 26, "accepted", None),
    ("/surname", "A" * 301, "contract", "maxLength"),
    ("/dateOfBirth", False, "decode", "type"),
    ("/dateOfBirth", 19700101, "decode", "type"),
    ("/dateOfBirth", "18oo0525", "decode", "date"),
    ("/dateOfBirth", "18000101", "accepted", None),
    ("/dateOfBirth", "20250203", "accepted", None),
    ("/nino", "XX999999X", "accepted", None),
    ("/nino", "ab000001c", "contract", "pattern"),
    ("/nino", "AB0000001C", "contract", "maxLength,pattern"),
    ("/contactDetails", [], "decode", "type"),
    ("/contactDetails", MISSING, "decode", "required"),
    ("/contactDetails/address1", "", "accepted", None),
    ("/contactDetails/address5", "A" * 36, "contract", "maxLength"),
    ("/contactDetails/address5", {"line": "x"}, "decode", "type"),
    ("/contactDetails/postcode", "P" * 11, "contract", "maxLength"),
    ("/contactDetails/countryCode", "GRG", "contract", "maxLength"),
    ("/contactDetails/countryCode", "Other", "accepted", None),
    ("/contactDetails/communicationPreference", "01", "contract", "pattern"),
    ("/contactDetails/phoneNumber", "1" * 16, "contract", "maxLength"),
    ("/contactDetails/email", "a@b@c", "accepted", None),
    ("/contactDetails/email", None, "accepted", None),
    ("/contactDetails/email", "a@b\n", "contract", "pattern"),
    ("/contactDetails/email", "a" * 63 + "@" + "b" * 251, "contract", "maxLength"),
    ("/registrationChannel", "offline", "contract", "pattern"),
    ("/nbaDetails", None, "accepted", None),
    ("/nbaDetails", "", "decode", "type"),
    ("/nbaDetails/sortCode", "12345", "contract", "minLength,pattern"),
    ("/nbaDetails/accountNumber", "1234567w", "contract", "pattern"),
    ("/nbaDetails/rollNumber", "a b & c", "contract", "pattern"),
    ("/version", "V2.0.01", "contract", "maxLength"),
    ("/title", 3, "accepted", None),
]


def requests(spark, bodies):
    rows = [(request_id, START_TIME, text) for request_id, text in enumerate(bodies)]
    return create_df(spark, "request_id bigint, ts timestamp, body string", rows)


def collect_in_request_order(df, *columns):
    return [row[1:] for row in collect_sorted_rows(df, "request_id", *columns)]


def test_fields_are_validated_independently(spark):
    screened_df = screen_applications(
        requests(spark, [body({path: value}) for path, value, _, _ in FIELD_CASES])
    )
    expected = [
        (verdict, rules and f"{path}: [{rules}]")
        for path, _, verdict, rules in FIELD_CASES
    ]
    assert collect_in_request_order(screened_df, "verdict", "error_detail") == expected


def test_first_failing_stage_sets_verdict_and_flag_disables_only_validation(spark):
    bodies = [
        "{",
        body({"/surname": MISSING, "/nino": "x"}),
        body({"/nino": "x", "/dateOfBirth": "20990101"}),
        body({"/dateOfBirth": "20250204"}),
        body({"/dateOfBirth": "17991231"}),
    ]
    validated_rows, unvalidated_rows = (
        collect_in_request_order(
            screen_applications(requests(spark, bodies), validate=flag), "verdict"
        )
        for flag in (True, False)
    )
    assert [verdict for (verdict,) in validated_rows] == [
        "no_json",
        "decode",
        "contract",
        "dob_future",
        "dob_too_early",
    ]
    assert [verdict for (verdict,) in unvalidated_rows] == [
        "no_json",
        "decode",
        "accepted",
        "accepted",
        "accepted",
    ]


def test_date_of_birth_is_validated_against_as_of_date(spark):
    screened_df = screen_applications(
        requests(spark, [body()]).drop("ts"), as_of=date(1969, 12, 31)
    )
    [(envelope,)] = collect_sorted_rows(screened_df, failure_envelope())
    assert list(json.loads(envelope).items()) == [
        ("errorMessageId", ""),
        ("errorMessage", "Invalid data found in request"),
        ("errorDetail", "Date of birth in the future"),
    ]


def test_type_mismatch_is_detected_despite_whitespace_or_escaped_keys(spark):
    invalid_body = body({"/surname": 1})
    key_variants = ['"surname" :\n', '"surn\\u0061me":', '"a\\"b": "\\":", "surname":']
    bodies = [
        invalid_body.replace('"surname":', key_variant) for key_variant in key_variants
    ]
    assert set(
        collect_sorted_rows(
            screen_applications(requests(spark, bodies)), "error_detail"
        )
    ) == {("/surname: [type]",)}


def test_rules_file_replaces_default_rules(spark, tmp_path):
    rules_path = tmp_path / "rules.json"
    rules_path.write_text(
        json.dumps(
            [
                {"path": "/dateOfBirth", "pattern": "^2"},
                {"path": "/nowhere", "min_length": 1},
            ]
        )
    )
    rules = load_rules(rules_path)
    assert rules[0] == FieldRule("/dateOfBirth", pattern="^2")
    screened_df = screen_applications(
        requests(spark, [body({"/nino": "anything"})]), rules=rules
    )
    assert collect_sorted_rows(screened_df, "error_detail") == [
        ("/dateOfBirth: [pattern]",)
    ]


def test_loads_rules_from_json_schema(tmp_path):
    schema_path = tmp_path / "schema.json"
    home_schema = {
        "type": "object",
        "properties": {
            "town": {"minLength": 0, "pattern": "^x"},
            "note": {"type": "string"},
        },
    }
    schema_path.write_text(
        json.dumps({"properties": {"name": {"maxLength": 9}, "home": home_schema}})
    )
    assert load_rules(schema_path) == (
        FieldRule("/name", max_length=9),
        FieldRule("/home/town", 0, None, "^x"),
    )


@pytest.mark.parametrize(
    ("pattern", "expected"),
    [
        ("^a$|b$", r"^a\z|b\z"),
        (r"\$\\$", r"\$\\\z"),
        (r"[$\]$]$", r"[$\]$]\z"),
        (r"\Q$\E$", r"\Q$\E\z"),
    ],
)
def test_strict_end_anchor_rewrites_only_dollar_anchors(pattern, expected):
    assert with_strict_end_anchor(pattern) == expected


def test_screening_is_idempotent_on_canonical_payloads(spark, awkward_dir):
    def build_payloads(df):
        accepted_df = screen_applications(df).filter(is_accepted())
        return accepted_df.select(
            "request_id", "ts", canonical_json(col("record")).alias("body")
        )

    payloads_df = build_payloads(read_table(spark, awkward_dir, "applications"))
    assert (
        collect_sorted_rows(build_payloads(payloads_df))
        == collect_sorted_rows(payloads_df)
        != []
    )


def test_decodes_custom_nested_schema(spark):
    fields = (
        TextField("id"),
        ObjectField(
            "stay",
            (Date("from"), ObjectField("room", (TextField("no"),))),
            required=False,
        ),
    )
    bodies = [
        '{"id": "a", "stay": {"from": "20240230", "room": {"no": "7"}}}',
        '{"id": "b"}',
        '{"stay": {"room": {"no": 7}}}',
    ]
    decoded_df = ingest_records(requests(spark, bodies), col("body"), fields)
    assert collect_in_request_order(
        decoded_df, "record", format_violation_codes(col("errors"))
    ) == [
        ({"id": "a", "stay": {"from": date(2024, 2, 29), "room": {"no": "7"}}}, ""),
        ({"id": "b", "stay": None}, ""),
        (None, "/id:required,/stay/from:required,/stay/room/no:type"),
    ]


def test_cleansing_handles_nested_fields_and_preserves_null_structs(spark):
    rows = [(0, {"town": " a  b ", "note": " n "}), (1, None)]
    df = create_df(
        spark, "request_id int, home struct<town: string, note: string>", rows
    )
    cleansed_df = normalize_records(
        clean_text(df, ["home.town"]), {"home": {"town": ascii_upper}}
    )
    assert collect_in_request_order(cleansed_df, "home") == [
        ({"town": "A B", "note": " n "},),
        (None,),
    ]
    with pytest.raises(ValueError, match="home.city"):
        clean_text(df, ["home.city"])


def test_all_raw_fields_can_be_selected_with_cleansed_record(spark):
    raw_columns = (
        column.alias(f"raw{index}")
        for index, column in enumerate(
            get_leaf_strings(col("sent"), APPLICATION_FIELDS).values()
        )
    )
    requests_df = requests(spark, [body({"/forename": " Robin"})]).repartition(1)
    wide_df = (
        normalize_applications(requests_df)
        .select("request_id", "record", *raw_columns)
        .distinct()
        .join(requests_df, "request_id")
    )
    assert collect_sorted_rows(
        wide_df.filter("raw0 <> raw1"), "raw0", "record.forename"
    ) == [(" Robin", "Robin")]


def test_structure_validation_is_stricter_than_decoding(spark):
    bodies = [
        body({"/version": None, "/contactDetails/geo.zone": {"x": 1}}),
        "[]",
        body({"/dateOfBirth": "?"}),
        "{",
    ]
    validated_df = validate_structure(parse_documents(requests(spark, bodies)))
    assert collect_in_request_order(
        validated_df, format_violation_codes(col("violations"))
    ) == [
        ("/contactDetails/geo.zone:additionalProperties,/version:type",),
        ("/:type",),
        ("",),
    ]


def test_strict_date_bounds(spark):
    cases = {
        MISSING: "missing",
        None: "not_string",
        "19900231": "unparseable",
        "20250204": "future",
        "00000229": "too_early",
        "18000101": "ok",
        "20250203": "ok",
    }
    documents_df = parse_documents(
        requests(spark, [body({"/dateOfBirth": value}) for value in cases])
    )
    validated_df = validate_date_bounds(
        documents_df, "dateOfBirth", lit(START_TIME.date())
    )
    assert [
        result for (result,) in collect_in_request_order(validated_df, "result")
    ] == list(cases.values())
