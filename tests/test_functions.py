"""Tests comparing column expressions with plain Python. The malformed JSON inputs are synthetic."""

import json
import random
from datetime import datetime, timedelta, timezone
from decimal import ROUND_HALF_UP, Decimal, localcontext

import pyarrow as pa
from pyspark.sql import functions as F

from ledgermill import views
from ledgermill.functions import clock, json_values, money, tariffs, text
from tests.odd_tables import PHONES, TAX_NUMBERS, TENANTS, TEXTS


def frame(spark, texts):
    return spark.createDataFrame(pa.table({"text": pa.array(texts, pa.string())}))


def evaluate(spark, column_fn, texts):
    return frame(spark, texts).select(column_fn("text")).toArrow()[0].to_pylist()


def generate_mutations(originals, count):
    """Return the originals plus `count` copies, each truncated or with one character deleted, inserted or replaced."""
    rng, texts = random.Random(7), list(originals)
    for _ in range(count):
        original = rng.choice(originals)
        position = rng.randrange(len(original) + 1)
        character = rng.choice('{}[]",:\\ 0.1e-x\n')
        head = original[:position]
        tail = original[position:]
        texts.append(
            rng.choice(
                [
                    head + tail[1:],
                    head + character + tail,
                    head + character + tail[1:],
                    head,
                ]
            )
        )
    return texts


def parse_json_object(raw_json, **options):
    try:
        value = json.loads(raw_json, **options)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def test_turkish_case_conversion_distinguishes_dotted_and_dotless_i(spark):
    assert evaluate(spark, text.turkish_lower, ["IŞIK İNŞAAT", None]) == [
        "ışık inşaat",
        None,
    ]
    assert evaluate(spark, text.turkish_upper, ["ışık inşaat"]) == ["IŞIK İNŞAAT"]


def test_mobile_number_strips_one_prefix_and_is_idempotent(spark):
    phones = [
        "+90 (555) 123 45 67",
        "05551234567",
        "5551234567",
        "9005551234567",
        "02121234567",
        "",
        None,
    ]
    normalized = evaluate(spark, text.mobile_number, phones)
    assert normalized == ["905551234567"] * 3 + [None] * 4
    assert evaluate(spark, text.mobile_number, normalized) == normalized


def test_full_match_rejects_trailing_newline(spark):
    def matches_strict_pattern(phone):
        return text.is_full_match(phone, text.STRICT_PHONE_PATTERN)

    assert evaluate(
        spark, matches_strict_pattern, ["+905551234567", "+905551234567\n", None]
    ) == [True, False, False]


def test_sms_segments_count_code_points(spark):
    texts = ["", "😀" * 160, "a" * 161, "a" * 306, "a" * 307]
    assert evaluate(spark, tariffs.sms_segments, texts) == [1, 1, 2, 2, 3]


def test_timezone_aware_datetime_is_converted_to_utc(cluster_like):
    istanbul_time = datetime(2024, 3, 10, 5, 30, tzinfo=timezone(timedelta(hours=3)))
    timestamp = clock.timestamp_literal(istanbul_time)
    row = (
        cluster_like.range(1)
        .select(clock.format_iso_timestamp(timestamp), clock.epoch_micros(timestamp))
        .first()
    )
    assert tuple(row) == ("2024-03-10T02:30:00", istanbul_time.timestamp() * 1_000_000)


def test_vat_and_gross_are_exact_across_magnitudes(spark):
    rng = random.Random(3)

    def generate_amount(max_digits):
        return Decimal(
            rng.randint(
                -(10 ** rng.randint(1, max_digits)), 10 ** rng.randint(1, max_digits)
            )
        ).scaleb(-4)

    lines = [
        (generate_amount(12), generate_amount(14), generate_amount(8))
        for _ in range(2000)
    ]
    lines += [
        (Decimal("0.0050"), Decimal(1), Decimal(1)),
        (Decimal("-0.0050"), Decimal("0.9999"), Decimal(1)),
    ]
    columns = {
        name: pa.array(values, pa.decimal128(18, 4))
        for name, values in zip("qpr", zip(*lines))
    }
    net = F.expr("q * p")
    vat = money.percent_hundredths(net, "r")
    result_df = spark.createDataFrame(pa.table(columns)).select(
        money.from_hundredths(vat), money.gross_total(net, vat)
    )
    with localcontext(prec=60, rounding=ROUND_HALF_UP):
        expected = [
            (round(q * p * r / 100, 4), round(q * p * (100 + r) / 100, 4))
            for q, p, r in lines
        ]
    assert [tuple(row) for row in result_df.collect()] == expected


def test_json_scalars_match_strict_parser(spark):
    originals = [
        '{"resource":"sms","amount":120}',
        '{"amount": -5, "resource": "\\u00e7", "resource": "x"}',
    ]
    texts = generate_mutations(originals, 3000)
    parsed_df = json_values.with_json_scalars(
        frame(spark, texts), "text", {"resource": "STRING", "amount": "BIGINT"}
    )
    for raw_json, resource, amount, is_object in parsed_df.select(
        "*", json_values.is_json_object("text")
    ).collect():
        expected = parse_json_object(raw_json)
        fields = expected or {}
        assert is_object == (expected is not None), raw_json
        assert resource == (
            fields.get("resource") if type(fields.get("resource")) is str else None
        ), raw_json
        assert amount == (
            fields.get("amount") if type(fields.get("amount")) is int else None
        ), raw_json


def test_json_struct_preserves_number_literals_and_tolerates_type_mismatches(spark):
    originals = [
        '{"code":200,"data":[{"v":12345678.50},7,{"v" : 1e3},"x",{"v":":1.50,"},[1],{"v":-0}]}',
        '{"data":{"v":1},"code":"a\\":2.0"}',
        '{"code":1.0,"data":[{"v":123456789012345678901234567890123456789012},null]}',
    ]
    texts = generate_mutations(originals, 3000)
    parsed_df = json_values.with_json_struct(
        frame(spark, texts),
        "reply",
        "text",
        "code: string, data: array<struct<v: string>>",
    )
    for raw_json, reply in parsed_df.collect():
        expected = parse_json_object(raw_json, parse_float=str, parse_int=str)
        assert (reply is None) == (expected is None), raw_json
        if expected is not None:
            data = expected.get("data")
            entries = data if isinstance(data, list) else []
            assert reply.code == expected.get("code"), raw_json
            values = [
                entry.get("v") if isinstance(entry, dict) else None for entry in entries
            ]
            assert [entry and entry.v for entry in reply.data or []] == values, raw_json


def test_number_literals_are_preserved_for_any_whitespace_and_field_name(spark):
    names = ["a ", "b:", "c\\", '"', ", {[", "x" * 100_000]
    texts = [
        f'{{{json.dumps(name)}{padding}:{padding}1.50, "s": ":2.0"}}'
        for name in names
        for padding in ("", " \n" * 40)
    ]
    results = evaluate(spark, json_values.keep_number_spelling, texts)
    assert [list(json.loads(result).values()) for result in results] == [
        ["1.50", ":2.0"]
    ] * len(texts)


def test_trailing_content_after_json_object_is_rejected(spark):
    suffixes = [
        ',"msg":"x"',
        ',"complete":true}',
        ",0]",
        ",{}",
        "]",
        '],"x":[1',
        ",{}]}",
        " \n",
    ]
    input_df = frame(spark, ['{"code":"200"}' + suffix for suffix in suffixes])
    parsed_df = json_values.with_json_struct(input_df, "reply", "text", "code: string")
    actual = parsed_df.select(
        "reply.code", json_values.is_json_object("text")
    ).collect()
    assert actual == [(None, False)] * 7 + [("200", True)]


def test_set_json_fields_preserves_other_fields(spark):
    def set_b(json_col):
        return json_values.set_json_fields(
            json_col, json_values.members(F.lit('{"b":2}'))
        )

    results = evaluate(spark, set_b, ['{"a":[0.5],"b":1}', "{", None])
    assert [json.loads(result) for result in results] == [
        {"a": [0.5], "b": 2},
        {"b": 2},
        {"b": 2},
    ]


def test_sql_functions_match_column_functions(spark):
    views.register_functions(spark)
    texts = [*PHONES, *TAX_NUMBERS, *TEXTS, None]
    for name in views.SQL_FUNCTIONS:
        column_fn = getattr(text, name, None) or getattr(tariffs, name)
        sql_results = (
            frame(spark, texts).selectExpr(f"{name}(text)").toArrow()[0].to_pylist()
        )
        assert sql_results == evaluate(spark, column_fn, texts), name


def test_views_enforce_tenant_isolation(spark, odd_dir, odd_rows):
    def get_visible_tenants(*access_args):
        views.register_views(spark, odd_dir, *access_args)
        return {
            row.tenant_id
            for row in spark.sql("SELECT DISTINCT tenant_id FROM audit_log").collect()
        }

    assert get_visible_tenants(TENANTS[0]) == {TENANTS[0]}
    assert get_visible_tenants(None) == set()
    assert get_visible_tenants(None, True) == {
        row["tenant_id"] for row in odd_rows["audit_log"]
    }
