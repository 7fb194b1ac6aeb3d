"""Block-wise operators must match a single sequential pass, regardless of block boundaries."""

import random
import re

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import lag, struct, zeroifnull

from millrace.operators import ordered
from millrace.operators.ordered import Ordering
from tests.models.basics import group_by
from tests.support import assert_same_rows, create_df, collect_rows


@pytest.mark.parametrize("block_rows", [1, 7, 10_000])
def test_blockwise_operators_match_window_functions(spark, block_rows):
    rng = random.Random(block_rows)
    rows = [
        (rng.choice(["hot", "hot", "a", None]), n, rng.choice([None, *range(9)]))
        for n in rng.sample(range(-99, 400), 200)
    ]
    input_df = create_df(spark, "key string, n bigint, v bigint", rows)
    ordering = Ordering.by_number(["key"], "n", block_rows)
    result_df = ordered.with_previous_row(input_df, ordering, ["v"])
    result_df = ordered.with_running_sum(result_df, ordering, zeroifnull("v"), "sum")
    result_df = ordered.with_preceding_max(result_df, ordering, "v", "max")
    window = Window.partitionBy("key").orderBy("n")
    window_cols = (
        lag(struct("v")).over(window),
        F.sum(zeroifnull("v")).over(window),
        F.max("v").over(ordered.preceding_window(window)),
    )
    assert_same_rows(
        result_df.drop(ordered.BLOCK), collect_rows(input_df.select("*", *window_cols))
    )


def assemble_records_sequentially(rows, max_lines, max_bytes):
    for path, file_rows in group_by(sorted(rows), lambda row: row[0]):
        records = []
        for _, _, text in file_rows:
            limit_reached = records and (
                len(records[-1]) == max_lines
                or len("\n".join(records[-1]).encode()) > (max_bytes or 1e9)
            )
            if not records or limit_reached or text.startswith("H"):
                records.append([])
            records[-1].append(text)
        yield from (
            (path, record_no, len(lines), "\n".join(lines))
            for record_no, lines in enumerate(records, 1)
        )
