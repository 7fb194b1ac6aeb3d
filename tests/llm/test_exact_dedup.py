import hashlib
import random
from collections import defaultdict

from pyspark.sql.functions import spark_partition_id

from millrace.llm.exact_dedup import (
    _range_partition_and_sort,
    drop_exact_duplicates,
    mark_exact_duplicates,
)
from millrace.session import override_setting
from tests.llm.support import (
    split_on_ascii_whitespace,
    assert_conflicting_columns_preserved,
    documents,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_values

EDGE_CASE_ROWS = [
    *((1, None), (2, ""), (3, " \t\v\f\r\n")),
    *(
        (4, "a b"),
        (4, "a b"),
        (None, "a\nb"),
        (5, "ab"),
        (5, "a\u00a0b"),
        (None, "A b"),
    ),
    *(
        (6, "x" * 2_000_000 + "y"),
        (7, "x" * 2_000_000 + "z"),
        (8, "x" * 2_000_000 + " z"),
    ),
]


def brute_force_dedup(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups["".join(split_on_ascii_whitespace(text))].append(
            (-len(text or ""), doc_id is None, doc_id or 0, doc_id)
        )
    return [
        (
            member[3],
            min(members)[3],
            len(members),
            rank == 0,
            hashlib.sha256(content.encode()).hexdigest(),
        )
        for content, members in groups.items()
        for rank, member in enumerate(sorted(members))
    ]


def test_edge_cases_match_brute_force(spark):
    assert_same_rows(
        mark_exact_duplicates(
            with_conflicting_columns(documents(spark, EDGE_CASE_ROWS))
        ),
        brute_force_dedup(EDGE_CASE_ROWS),
    )


def test_merges_groups_across_batches_and_partitions(spark):
    rng = random.Random(8)
    texts = ["hot"] * 700 + [
        f"a long shared beginning {rng.randrange(300)}" for _ in range(1300)
    ]
    rows = [(rng.randrange(1500), text + " " * rng.randrange(3)) for text in texts] + [
        (0, "same")
    ] * 300
    with (
        override_setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", "17"),
        override_setting(
            spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"
        ),
    ):
        assert_same_rows(
            mark_exact_duplicates(documents(spark, rows).repartition(5)),
            brute_force_dedup(rows),
        )


def test_skewed_group_is_sorted_across_partitions(spark):
    skewed_df = spark.range(4000).selectExpr(
        "id", "0 as row_key", "1 as length", "binary('x') as content"
    )
    with override_setting(
        spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"
    ):
        with override_setting(spark, "spark.sql.shuffle.partitions", "8"):
            assert (
                max(
                    collect_values(
                        _range_partition_and_sort(skewed_df)
                        .groupBy(spark_partition_id())
                        .count(),
                        "count",
                    )
                )
                < 1000
            )


def test_drop_exact_duplicates_keeps_one_full_row_per_group(spark):
    deduplicated_df = drop_exact_duplicates(
        with_conflicting_columns(documents(spark, EDGE_CASE_ROWS))
    )
    assert_same_rows(
        deduplicated_df.select("doc_id", "text"),
        [EDGE_CASE_ROWS[index] for index in (2, 3, 7, 8, 9, 11)],
    )
    assert_conflicting_columns_preserved(deduplicated_df)
