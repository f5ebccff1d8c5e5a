"""Test parsing of JSON messages and CSV lines. All malformed inputs are synthetic."""

import json
import random
from datetime import datetime, timezone

import pytest
from pyspark.sql.functions import lit

from leeway.errors import MissingInputError
from leeway.functions.csv_cells import split_cells
from leeway.functions.json_fields import with_json_fields
from leeway.functions.times import parse_iso_timestamp
from leeway.jobs.ingest import ingest_csv
from leeway.plans import ingestion
from leeway.session import create_small_dataframe
from leeway.sources import schemas
from leeway.sources.channels import parse_kafka_uri, from_kafka_records
from leeway.sources.events import parse_events, get_rejected_messages
from leeway.spec import BANK, CARD
from tests.support import assert_same_rows, get_physical_plan

NOON = datetime(2025, 3, 18, 12, tzinfo=timezone.utc)


def make_text_df(spark, values):
    return create_small_dataframe(spark, [(value,) for value in values], "text string")


def test_is_object_requires_single_well_formed_json_object(spark):
    valid = [
        "{}",
        ' {"a": 1} ',
        '{"a": NaN}',
        '{"b": [1, {"a": "x"}], "a": 2}',
        '{\n"a": 1\n}',
    ]
    invalid = [
        None,
        "",
        " ",
        "null",
        "1",
        '"a"',
        "[]",
        '[{"a": 1}]',
        '{"a": 1',
        '{"a": 1} x',
        '{"a": 1}{"a": 2}',
    ]
    invalid += [
        '{"a": 1}, {"a": 2}',
        "{'a': 1}",
        '{"a": 1,}',
        '{"a": 01}',
        '{"b": {"c": tru}, "a": 1}',
        '{"a": 1}]',
    ]
    parsed_df = with_json_fields(
        make_text_df(spark, valid + invalid), "text", {"a": "int"}
    )
    assert_same_rows(
        parsed_df.select("text", "is_object"),
        [(text, text in valid) for text in valid + invalid],
    )
    assert parsed_df.filter("NOT is_object AND a IS NOT NULL").isEmpty()


def test_type_mismatch_nulls_only_affected_field(spark):
    cases = {
        '{"s": "a", "inner": {"x": 1, "n": 2}, "last": 3}': ("a", 1.0, 2, 3),
        '{"s": 12, "inner": {"x": "1.5", "n": 2.5}, "last": 3}': (None, None, None, 3),
        '{"s": {"s": "a"}, "inner": {"x": NaN, "n": [1]}, "last": 3}': (
            None,
            None,
            None,
            3,
        ),
        '{"s": NaN, "inner": {"x": "Infinity", "n": 3000000000}, "last": 3}': (
            None,
            None,
            None,
            3,
        ),
        '{"s": true, "inner": [1], "last": 3}': (None, None, None, 3),
        '{"last": "3", "inner": {"n": -1, "other": 0, "x": 2e-3}, "s": ""}': (
            "",
            0.002,
            -1,
            None,
        ),
    }
    fields = {"s": "string", "inner": {"x": "double", "n": "int"}, "last": "bigint"}
    parsed_df = with_json_fields(make_text_df(spark, cases), "text", fields)
    assert_same_rows(
        parsed_df, [(text, True, *values) for text, values in cases.items()]
    )


def test_timestamp_parsing_requires_timezone(spark):
    valid = [
        "2025-03-18T12:00:00Z",
        "2025-03-18T14:00:00.000+02:00",
        "2025-03-18T06:30:00-0530",
    ]
    invalid = [
        "2025-03-18T12:00:00",
        "2025-03-18",
        "2025-02-30T12:00:00Z",
        "2025-03-18T12:00:00Z\n",
        "now",
        "",
        None,
    ]
    parsed_df = make_text_df(spark, valid + invalid).select(
        "text", parse_iso_timestamp("text")
    )
    assert_same_rows(
        parsed_df, [(text, NOON) for text in valid] + [(text, None) for text in invalid]
    )


def test_each_message_is_parsed_or_rejected_with_one_reason(spark):
    expected_reasons = {
        '{"event_id": "a", "dataset": "creditcard"}': None,
        '{"event_id": "b", "dataset": "credit\\u0063ard", "features": 3}': None,
        '{"event_id": "", "dataset": "bank_marketing"}': None,
        None: "empty",
        "  ": "empty",
        '{"event_id": "a", "dataset": "creditcard"': "not_json_object",
        '{"event_id":"a","dataset":"creditcard"}],"x":[': "not_json_object",
        '{"event_id":"a","dataset":"creditcard"}],"__whole__":true} junk': "not_json_object",
        '{"event_id":"a","dataset":"creditcard"},{"__seal__":0}] junk': "not_json_object",
        '{"event_id":"a","dataset":"creditcard","features":{]"v1":1.0},"true_label":1}': "not_json_object",
        '{"event_id": 7, "dataset": "other"}': "no_event_id",
        '{"trace": {"event_id": "a"}, "dataset": "creditcard"}': "no_event_id",
        '{"event_id": "a", "dataset": "CreditCard"}': "unknown_dataset",
        '{"event_id": "creditcard"}': "unknown_dataset",
    }
    messages_df = create_small_dataframe(
        spark,
        [(i, NOON, payload) for i, payload in enumerate(expected_reasons)],
        schemas.MESSAGES,
    )
    events_df = parse_events(messages_df, [CARD, BANK]).select("payload", lit(None))
    assert_same_rows(
        get_rejected_messages(messages_df, [CARD, BANK])
        .select("payload", "reason")
        .union(events_df),
        expected_reasons.items(),
    )


def test_fuzzed_message_validation_matches_python_json_parser(spark):
    def is_valid_event(payload: str) -> bool:
        try:
            event = json.loads(payload)
        except ValueError:
            return False
        has_id = isinstance(event, dict) and isinstance(event.get("event_id"), str)
        return has_id and event.get("dataset") == CARD.dataset

    rng, payloads = random.Random(3), []
    for _ in range(20_000):
        chars = list(
            '{"event_id":"a","features":{"v1":1.5,"v2":NaN},"x":[{},"y"],"dataset":"creditcard"}'
        )
        for _ in range(rng.randint(1, 3)):
            index = rng.randrange(len(chars) + 1)
            chars[index : index + rng.randrange(2)] = rng.choices(
                '{}[]",: \\01e.-', k=rng.randrange(2)
            )
        payloads.append("".join(chars))
    messages_df = create_small_dataframe(
        spark, [(i, NOON, text) for i, text in enumerate(payloads)], schemas.MESSAGES
    )
    events_df = parse_events(messages_df, [CARD]).select("message_id", lit(True))
    rejected_df = get_rejected_messages(messages_df, [CARD]).select(
        "message_id", lit(False)
    )
    assert_same_rows(
        events_df.union(rejected_df), enumerate(map(is_valid_event, payloads))
    )


def test_payload_is_validated_once_and_parsed_once(spark, tiny):
    plan = get_physical_plan(ingestion.parse_card_events(spark, tiny))
    assert (plan.count("from_json(ArrayType"), plan.count("from_json(StructField")) == (
        1,
        1,
    )


def test_converts_kafka_records_to_messages(spark):
    records_df = create_small_dataframe(
        spark,
        [(0, 5, NOON, b"{}"), (1, 5, NOON, None)],
        "partition int, offset bigint, timestamp timestamp, value binary",
    )
    assert_same_rows(
        from_kafka_records(records_df), [(5, NOON, "{}"), (2**48 + 5, NOON, None)]
    )
    assert parse_kafka_uri("kafka://one:9092,two:9092/events") == (
        "one:9092,two:9092",
        "events",
    )
    with pytest.raises(MissingInputError):
        parse_kafka_uri("kafka://one:9092")


def test_split_cells_handles_quoted_and_empty_fields(spark):
    cases = {
        "a;;b;": ["a", None, "b", None],
        '"a;b";"say ""hi""";""; c ': ["a;b", 'say "hi"', None, " c "],
        '5" disk;x': ['5" disk', "x"],
        '"a;b" c"";x': ['a;b c""', "x"],
        '"open;x': None,
        'x;"a""': None,
        '"' + "long; " * 20_000 + '";x': ["long; " * 20_000, "x"],
    }
    assert_same_rows(
        make_text_df(spark, cases).select("text", split_cells("text", ";")),
        cases.items(),
    )
