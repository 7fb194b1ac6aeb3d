import pytest
from pyspark.sql.functions import col, lit

from millrace import SettingError
from millrace.operators import fields, paths
from millrace.operators.errors import list_errors, track_errors
from tests.support import create_df, collect_rows, utc, collect_values


@pytest.fixture
def nested(spark):
    rows = [(1, {"a": "x", "in": {"b": "y"}}, {"k": "v"}), (2, None, None)]
    return create_df(
        spark,
        "id int, s struct<a:string, in:struct<b:string>>, m map<string,string>",
        rows,
    )


def test_set_field_creates_parents_only_for_non_null_values(nested):
    updated_df = paths.set_field(
        paths.set_field(nested, "s.new.c", col("s.a")), "m.`x.y`", lit("z")
    )
    assert collect_rows(updated_df) == [
        (1, {"a": "x", "in": {"b": "y"}, "new": {"c": "x"}}, {"k": "v", "x.y": "z"}),
        (2, None, {"x.y": "z"}),
    ]
    with pytest.raises(SettingError):
        paths.set_field(nested, "id.child", lit(1))


def test_drop_fields_ignores_missing_fields_and_removes_empty_structs(nested):
    result_df = fields.drop_fields(nested, ["s.in.b", "s.nope", "nope", "m.k"])
    assert collect_rows(result_df) == [(1, {"a": "x"}, {}), (2, None, None)]


def test_select_fields_preserves_nesting_and_drops_empty_rows(nested):
    assert collect_rows(
        fields.select_fields(nested, ["s.in.b", "m.other", "nope"], carry=["id"])
    ) == [(1, {"in": {"b": "y"}}, {})]


def test_rename_moves_fields_between_maps_and_structs(nested):
    assert collect_rows(fields.rename(nested, "m.k", "s.a").select("s.a", "m")) == [
        ("v", {}),
        (None, None),
    ]


def test_label_preserves_existing_value_and_records_error(nested):
    labelled_df = fields.label(track_errors(nested), "s.a", "set")
    assert collect_values(labelled_df, "s.a") == ["x", "set"]
    assert collect_rows(list_errors(labelled_df, "id").select("id", "stage")) == [
        (1, "label")
    ]
    assert collect_values(fields.label(nested, "s.a", "set", override=True), "s.a") == [
        "set",
        "set",
    ]


def test_add_tags_does_not_overwrite_existing_values(spark):
    tagged_df = fields.add_tags(
        create_df(spark, "env string", ["own", None]),
        {"env": "prod"},
        time_tag="seen",
        now="2024-03-05",
    )
    assert collect_rows(tagged_df) == [
        ("own", utc(2024, 3, 5)),
        ("prod", utc(2024, 3, 5)),
    ]


def test_filter_records_matches_any_type_as_string(nested):
    assert collect_values(
        fields.filter_records(nested, ["id", "nope"], "^2$"), "id"
    ) == [1]
    assert collect_values(
        fields.filter_records(nested, ["m.k"], mode="keep"), "id"
    ) == [1]


def test_sanitize_names_at_every_depth(spark):
    raw_df = create_df(
        spark, "`a-b` int, `A.b` struct<`9`:map<string,int>>", [(1, {"9": {"_x y": 2}})]
    )
    assert fields.sanitize_names(raw_df).toArrow().to_pylist(
        maps_as_pydicts="strict"
    ) == [{"a_b": 1, "A_b_1": {"K9": {"x_y": 2}}}]


def test_conform_to_schema_casts_columns_and_applies_defaults(spark):
    raw_df = create_df(
        spark,
        "n string, at bigint, more int",
        [("7", 1709251200, 1), ("x", None, 2), (None, None, 3)],
    )
    conformed_df = fields.conform_to_schema(
        raw_df, "size bigint, at timestamp", sources={"size": "n"}, defaults={"size": 0}
    )
    assert collect_rows(conformed_df) == [(7, utc(2024, 3, 1)), (None, None), (0, None)]
