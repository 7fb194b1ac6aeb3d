"""All log lines are synthetic test data."""

import pytest

from millrace import SettingError
from millrace.functions.times import TimestampParser
from millrace.operators import parsers
from millrace.operators.errors import list_errors, track_errors
from millrace.operators.parsers import DROP, ParsePolicy
from millrace.streaming.runner import dry_run
from tests.support import create_lines_df, collect_rows, utc, collect_values


def collect_parsed_fields(parsed_df):
    return collect_rows(parsed_df.drop("file_path", "line_no"))


def test_raw_lines_stay_unchanged(spark):
    parsed_df = parsers.parse_raw(
        create_lines_df(spark, " a ", "\u3000"), now="2024-03-05"
    )
    assert collect_parsed_fields(parsed_df) == [(" a ", utc(2024, 3, 5))]


def test_delimited_parser_defaults_empty_fields_and_treats_quotes_literally(spark):
    lines_df = create_lines_df(
        spark, '"a||\xa01 ||2024-02-29 08:00:00', "||||", "a||x||", "a||1"
    )
    parsed_df = parsers.parse_delimited(
        lines_df,
        "s string, n int, t timestamp",
        sep="||",
        times=TimestampParser(tz="+08:00"),
        now="2024-03-05",
    )
    assert collect_parsed_fields(parsed_df) == [
        ('"a', 1, utc(2024, 2, 29), None),
        ("", 0, utc(2024, 3, 5), None),
        (None, None, None, "a||x||"),
        (None, None, None, "a||1"),
    ]


@pytest.mark.parametrize(
    "policy, expected",
    [
        (ParsePolicy(), [(1, None), (None, "x")]),
        (DROP, [(1,)]),
        (ParsePolicy("drop", keep_raw=True), [(1, "1"), (None, "x")]),
        (ParsePolicy(labels={"env": "prod"}), [(1, "prod", None), (None, None, "x")]),
    ],
)
def test_parse_policies(spark, policy, expected):
    assert (
        collect_parsed_fields(
            parsers.parse_delimited(
                create_lines_df(spark, "1", "x"), "n int", policy=policy
            )
        )
        == expected
    )


def test_labels_override_regex_captures_but_not_json_fields(spark):
    policy = ParsePolicy("drop", labels={"env": "label"})
    json_df = parsers.parse_json_lines(
        create_lines_df(spark, '{"env":"own"}', "{}"), "env string", policy=policy
    )
    assert collect_values(json_df, "env") == ["own", "label"]
    assert collect_parsed_fields(
        parsers.parse_regex(create_lines_df(spark, "own"), "(?P<env>.*)", policy=policy)
    ) == [("label",)]


def test_access_format_variables_end_at_the_next_literal(spark):
    parsed_df = parsers.parse_access_log(
        create_lines_df(spark, " [a b]^-|\tc ", "[a]^1|c d"),
        "[$who]^${size}|$rest",
        "size bigint",
    )
    assert collect_parsed_fields(parsed_df) == [
        ("a b", 0, "c", None),
        (None, None, None, "[a]^1|c d"),
    ]


@pytest.mark.parametrize(
    "log_format, schema",
    [("no variables", None), ("$a$b", None), ("$a $a", None), ("$a", "b int")],
)
def test_invalid_access_formats_are_rejected(spark, log_format, schema):
    with pytest.raises(SettingError):
        parsers.parse_access_log(create_lines_df(spark), log_format, schema)


def test_finds_log_format_in_server_config():
    config = """
        # log_format main 'old';
        log_format main_2 '$other';
        log_format main escape=json '$addr "$request" '
                                    "\\"$agent\\";";
    """
    assert parsers.find_log_format(config, "main") == '$addr "$request" "$agent";'


def test_json_lines_emit_one_row_per_object_and_track_empty_arrays_as_errors(spark):
    lines_df = create_lines_df(
        spark, '[{"id":1493797500346428926},{"id":"2"}]', "[]", "[{},3]"
    )
    assert collect_parsed_fields(parsers.parse_json_lines(lines_df, "id bigint")) == [
        (0, 1493797500346428926, None),
        (1, None, None),
        (0, None, "[{},3]"),
    ]
    tracked_df = parsers.parse_json_lines(track_errors(lines_df), "id bigint")
    assert collect_values(list_errors(tracked_df), "input") == ["[]", "[{},3]"]
    assert dry_run(tracked_df) == {"rows": 4, "errors": 2}


def test_logfmt_emits_one_row_per_embedded_line(spark):
    parsed_df = parsers.parse_logfmt(
        create_lines_df(spark, "n=1 ok=t\r\nn=x\n\nwords"), "n double, ok boolean"
    )
    assert collect_parsed_fields(parsed_df) == [
        (1.0, True, None),
        (None, None, None),
        (None, None, "words"),
    ]
