import random

import pytest
from pyspark.sql.functions import col, get, to_json
from pyspark.sql.types import DoubleType, TimestampType

from millrace import SettingError
from millrace.functions import casts, jsons, regex, text, times
from millrace.settings import as_struct
from tests.models.basics import WHITESPACE_CHARS
from tests.support import create_df, collect_rows, utc, collect_values


def check(spark, column_fn, cases: dict, input_type="string"):
    """Assert that ``column_fn`` maps each key of ``cases`` to its value, and null to null."""
    input_df = create_df(spark, f"value {input_type}", [*cases, None])
    assert dict(
        zip([*cases, None], collect_values(input_df.select(column_fn(col("value")))))
    ) == cases | {None: None}


def test_trim_strips_only_unicode_whitespace(spark):
    assert sorted(text.WHITE_SPACE) == sorted(WHITESPACE_CHARS)
    check(
        spark,
        text.trim,
        {
            f"{WHITESPACE_CHARS}a \n b{WHITESPACE_CHARS}": "a \n b",
            WHITESPACE_CHARS: "",
            "\u200ba\x1f": "\u200ba\x1f",
            " 📦": "📦",
        },
    )


def test_utf8_prefix_does_not_split_multibyte_characters(spark):
    check(
        spark,
        lambda value: text.utf8_prefix(value, 4),
        {"abcd": "abcd", "abcé": "abc", "ééé": "éé", "a📦": "a"},
    )


def test_clean_name_and_clean_key_are_consistent(spark):
    cases = {
        "a-b/1.2": "a_b_1_2",
        "__x": "x",
        "200": "K200",
        "é ": "K",
        " t- ": "t_",
        "📦a📦": "a_",
    }
    assert {name: text.clean_name(name) for name in cases} == cases
    check(spark, text.clean_key, cases)


def test_named_group_indexes_count_only_capturing_groups():
    pattern = regex.to_java_pattern(
        r"\((a)[(](?:b)(?<=b)(?P<first_name>c)(?<x>d)|(?P<x>e)$"
    )
    assert pattern.groups == {"first_name": [2], "x": [3, 4]}
    assert pattern.text.endswith(r"\z")


def test_posix_classes_and_line_endings_follow_re2_semantics(spark):
    pattern = regex.validate_pattern("^[[:alpha:]_]+.$").text
    check(
        spark,
        lambda value: value.rlike(pattern),
        {"a_b\u2028": True, "ab\n": False, ":b": False},
    )
    with pytest.raises(SettingError, match="bad pattern"):
        regex.validate_pattern("(")


def test_extract_groups_handles_internal_separator_in_input(spark):
    def extract_second_group(value):
        return get(regex.extract_groups(value, "^([^,]*),([^,]*)", [1, 2]), 2)

    check(
        spark,
        extract_second_group,
        {"a,b": "b", "\x01a\x01,\x01$1\\": "\x01$1\\", "no\x01comma\x01": None},
    )


def test_conversions_are_stricter_than_spark_casts(spark):
    check(
        spark,
        casts.to_long,
        {
            "+7": 7,
            "-9223372036854775808": -(2**63),
            "9223372036854775808": None,
            " 1": None,
        },
    )
    check(
        spark,
        casts.to_double,
        {".5": 0.5, "2.": 2.0, "1e3": 1000.0, "1d": None, "NaN": None, "1e999": None},
    )
    check(
        spark,
        casts.truncate_to_long,
        {"-1.9": -1, "9007199254740993.5": 2**53 + 1, "1e-99999": 0, "1e19": None},
    )
    check(spark, casts.to_bool, {"T": True, "False": False, "yes": None, "1": None})


def test_to_text_uses_plain_decimal_and_rfc3339_formats(spark):
    doubles = {3.0: "3", 1e10: "10000000000", -1.5e-7: "-0.00000015"}
    check(spark, lambda value: casts.to_text(value, DoubleType()), doubles, "double")
    timestamps = {utc(2024, 2, 29, 1, 2, 3, 400): "2024-02-29T01:02:03.0004Z"}
    check(
        spark,
        lambda value: casts.to_text(value, TimestampType()),
        timestamps,
        "timestamp",
    )


def test_default_timezone_and_year_apply_only_when_missing(spark):
    parser = times.TimestampParser(
        [*times.COMMON_FORMATS, "rfc850", "dd.MM.yyyy HH'h'"],
        tz="Asia/Shanghai",
        year=2020,
    )
    noon = utc(2020, 2, 29, 12)
    tz_naive = ["Feb 29 20:00:00", "2020/02/29 20:00:00", "29.02.2020 20h"]
    tz_aware = [
        "2020-02-29t12:00:00z",
        "Saturday, 29-Feb-20 12:00:00 GMT",
        "20200229T140000+02",
        "1582977600000",
    ]
    check(
        spark,
        parser,
        dict.fromkeys(tz_naive + tz_aware, noon)
        | {"2021-02-29": None, "29.02.-2020 20h": None},
    )


def test_period_start_aligns_pre_epoch_timestamps(spark):
    cases = {
        utc(1969, 12, 31, 23, 59, 59, 1): utc(1969, 12, 31, 23, 55),
        utc(2024, 3, 1, 0, 5): utc(2024, 3, 1, 0, 5),
    }
    check(spark, lambda value: times.period_start(value, 300), cases, "timestamp")


def test_json_parse_requires_exactly_one_valid_value(spark):
    invalid = ["", "{} x", "{}]", "{},1", "{}{}", "{'a':1}", "NaN", "01", '{"a":1,}']
    cases = dict.fromkeys(invalid) | {' {"a":1,"a":2} ': '{"a":2}', "null": "null"}
    check(spark, lambda value: to_json(jsons.parse(value)), cases)


def test_json_fast_path_matches_exact_parser(spark):
    rng = random.Random(3)
    values = '1 -0 1.0 1e400 1e7 99999999999999999999 "1" "" "x" "true" "NaN" "[" true null [] [{}] {}'.split()
    values += ['{"s":"y"}', '{"s":2}', '"2024-02-29T00:00:00Z"']

    def generate_object():
        members = ",".join(
            f'"{key}":{rng.choice(values)}'
            for key in rng.choices("sSldbto", k=rng.randint(0, 3))
        )
        return (
            "{"
            + members
            + "}"
            + rng.choice(
                [""] * 16 + [" ", "}", ",{}", ",null", "]}", '],"sealed":[{},{}']
            )
        )

    def generate_line():
        return (
            generate_object()
            if rng.random() < 0.7
            else f"[{generate_object()},{generate_object()}]"
        )

    schema = as_struct(
        "s string, l bigint, d double, b boolean, t timestamp, o struct<s:string>"
    )
    value = col("value")
    input_df = create_df(spark, "value string", [generate_line() for _ in range(3000)])
    fast_path_df = input_df.withColumn("quick", jsons.parse_fast_path(value, schema))
    comparison_df = fast_path_df.select(
        value,
        jsons.parse_typed_objects(value, schema, col("quick")),
        jsons.parse_typed_objects(value, schema),
    )
    assert [row for row in collect_rows(comparison_df) if row[1] != row[2]] == []


def test_parse_raw_fields_preserves_number_literals_and_key_order(spark):
    cases = {
        '{"n": 1.50, "s": "|a|", "o": {"z": [1E3, "7|"], "a": null}, "t": true, "x": null}': [
            {
                "n": "1.50",
                "s": "|a|",
                "o": '{"z":[1E3,"7|"],"a":null}',
                "t": "true",
                "x": None,
            }
        ],
        ' [{"a":"\\"1"},{}]': [{"a": '"1'}, {}],
    }
    check(spark, jsons.parse_raw_fields, cases)
