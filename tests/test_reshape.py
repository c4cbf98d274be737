import json

from pyspark.sql.functions import count_distinct

from opstally.operators.reshape import explode_values, with_subtotals, with_total_row
from tests.support import assert_rows_equal, make_df


def test_explode_values_preserves_every_input_row(spark):
    invalid_lists = [
        "",
        " left",
        '["cut',
        "[1]",
        '["a"] tail',
        "['a']",
        '["a",]',
        '"quoted"',
    ]
    texts = [None, "[ ]", '["\\u00e9", null, "é"]', *invalid_lists]
    df = make_df(spark, "id int, text string", enumerate(texts))
    assert_rows_equal(
        explode_values(df, "text", "position", "value"),
        [(0, None, None), (1, None, None), (2, 0, "é"), (2, 1, None), (2, 2, "é")]
        + [(row_id, 0, text) for row_id, text in enumerate(invalid_lists, start=3)],
    )


def test_explode_values_does_not_truncate_long_list(spark):
    df = make_df(
        spark, "text string", [(json.dumps(['a "b"'] * 50_000 + ["\n" * 50_000]),)]
    )
    assert explode_values(df, "text", "position", "value").count() == 50_001


def test_total_row_sums_numeric_columns_and_skips_missing_values(spark):
    schema = "name string, days int, share double"
    df = make_df(
        spark, schema, [("a", 226, 0.5), ("b", None, float("nan")), ("c", 251, None)]
    )
    assert_rows_equal(with_total_row(df).filter("is_total"), [(True, None, 477, 0.5)])
    assert_rows_equal(with_total_row(make_df(spark, schema)), [(True, None, 0, 0.0)])


def test_subtotals_are_distinct_from_null_keys_and_empty_input_has_grand_total(spark):
    def compute_subtotals(rows):
        df = make_df(spark, "team string, org string", rows)
        return with_subtotals(df, ["team"], ["team", "all"], [count_distinct("org")])

    assert_rows_equal(
        compute_subtotals([(None, "x"), ("a", "x"), ("a", None)]),
        [("team", None, 1), ("team", "a", 1), ("all", None, 1)],
    )
    assert_rows_equal(compute_subtotals([]), [("all", None, 0)])
