"""Fuzz the message decoder and line parser with corrupted input, comparing against pure Python reference parsers."""

import json
import random
import re
from datetime import datetime

from tests.support import event, create_df, collect_sorted_rows
from tillworks.schemas import EVENT_JSON_NAMES, SALE, SALE_EVENTS
from tillworks.sources import landing
from tillworks.streaming.decode import decode

PYTHON_TYPES = {
    "string": {str},
    "timestamp_ntz": {str},
    "double": {int, float},
    "int": {int},
    "boolean": {bool},
}


def generate_corrupted_texts(text, replacements, count):
    """Return `count` distinct variants of `text`, each with up to two spans replaced by values from `replacements`."""
    rng, variants = random.Random(11), set()
    while len(variants) < count:
        variant = text
        for _ in range(rng.randint(1, 2)):
            start = rng.randrange(len(variant) + 1)
            variant = (
                variant[:start]
                + rng.choice(replacements)
                + variant[start + rng.choice([0, 0, 1, 1, 5]) :]
            )
        variants.add(variant)
    return sorted(variants)


def parse_timestamp_strict(text, pattern):
    if not re.fullmatch(pattern, text, re.ASCII):
        raise ValueError(text)
    return datetime.fromisoformat(text)


def get_expected_reject_reason(payload):
    try:
        fields = json.loads(payload, parse_constant=int)
    except ValueError:
        return "not_an_object"
    if not isinstance(fields.get("event_id"), str):
        return "no_event_id"
    for name, sql_type in SALE_EVENTS.items():
        value = fields.get(EVENT_JSON_NAMES.get(name, name))
        if value is not None and type(value) not in PYTHON_TYPES[sql_type]:
            return "bad_field"
    try:
        if fields.get("timestamp") is not None:
            parse_timestamp_strict(
                fields["timestamp"], r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d{1,6})?"
            )
    except ValueError:
        return "bad_field"
    return None


def test_corrupted_messages_get_expected_reject_reason(spark):
    fields = {
        EVENT_JSON_NAMES.get(name, name): value
        for name, value in event("7", region="1").items()
    }
    replacements = ["", *'{}[]",:\\ \t\0-.e1é', "null", "NaN"]
    payloads = generate_corrupted_texts(
        json.dumps(fields, default=datetime.isoformat), replacements, 6000
    )
    reason_by_payload = dict(
        collect_sorted_rows(
            decode(create_df(spark, "payload string", zip(payloads))),
            "payload",
            "reason",
        )
    )
    assert len(set(reason_by_payload.values())) == 4
    assert [
        payload
        for payload in payloads
        if reason_by_payload[payload] != get_expected_reject_reason(payload)
    ] == []


def test_decoder_rejects_oversized_messages_without_failing(spark):
    values = [
        "[" * 990 + "]" * 990,
        "[" * 50_000 + "]" * 50_000,
        "9" * 5000,
        "1e999999999999",
        str([1] * 100_000),
    ]
    payloads = [
        f'{{"event_id": "E", "{name}": {value}}}'
        for name in ("region", "quantity")
        for value in values
    ]
    assert decode(create_df(spark, "payload string", zip(payloads))).filter(
        "reason IS NOT NULL"
    ).count() == len(payloads)


def parse_expected_sale(line):
    raw_fields = re.findall(r',("(?:[^"]|"")*"|[^,"]*)', "," + line)
    if len(raw_fields) != len(SALE) or ",".join(raw_fields) != line:
        return None
    unquoted_fields = (
        field[1:-1].replace('""', '"') if field.startswith('"') else field
        for field in raw_fields
    )
    parsers = {"string": str, "double": float, "int": int}
    parsers["timestamp_ntz"] = lambda text: parse_timestamp_strict(
        text, r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d"
    )
    try:
        return tuple(
            parsers[sql_type](text) if text else None
            for sql_type, text in zip(SALE.values(), unquoted_fields)
        )
    except ValueError:
        return None


def test_corrupted_and_oversized_lines_are_parsed_or_flagged_as_malformed(spark):
    line = (
        'S1,2025-01-06 08:02:00,C1,P1,"Cap, 12""", Sports,,"",Cash,1.50,-2,0.0,SP1,ST1'
    )
    oversized_lines = ["," * 50_000, '"' * 50_001, line.replace("Cap", 'a""' * 50_000)]
    lines = (
        generate_corrupted_texts(line, ["", '""', *'",\\ \t#-.e1é'], 6000)
        + oversized_lines
        + ["\0" + line, line + "\0"]
    )
    parsed_df = landing.parse_lines(
        create_df(spark, "file_name string, line_text string", zip(lines, lines))
    )
    sales_by_line = {
        row[0]: row[1:] for row in landing.well_formed(parsed_df).collect()
    }
    assert [
        line for line in lines if sales_by_line.get(line) != parse_expected_sale(line)
    ] == []
    assert (
        1000
        < len(sales_by_line)
        == len(lines) - landing.get_malformed_lines(parsed_df).count()
    )
