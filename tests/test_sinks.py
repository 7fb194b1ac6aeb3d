import gzip
import io
import json
import urllib.error
import urllib.request

import pytest
from pyspark.errors import PythonException
from millrace.operators.parsers import parse_delimited, parse_json_lines
from millrace.sinks.delivery import DeliveryConfig, deliver
from millrace.sinks.tables import BatchTable
from tests.support import assert_same_rows, collect_rows, utc


def test_batch_append_is_atomic_and_idempotent(spark, tmp_path):
    table = BatchTable(str(tmp_path / "t"))
    assert table.read(spark, "id bigint").count() == 0
    assert table.append(spark.range(2), 0) and not table.append(spark.range(9), 0)
    with pytest.raises(Exception, match="broken"):
        table.append(
            spark.range(9).selectExpr("if(id = 8, raise_error('broken'), id) as id"), 1
        )
    assert_same_rows(table.read(spark), [(0, 0), (1, 0)])


def test_rows_that_exhaust_retries_are_dead_lettered_or_fail_the_job(spark, tmp_path):
    def send_with_failures(batch):
        if batch.rows["id"][0].as_py() == 0:
            raise ConnectionError(f"down at try {batch.id.count('r') + 1}")
        return None if batch.id.endswith("rr") else {0: "busy"}

    df = spark.range(2)
    dead_letter_dir = str(tmp_path / "dead")
    deliver(
        df,
        send_with_failures,
        DeliveryConfig(dead_letter_dir, max_rows=1, pause_seconds=0),
    )
    assert collect_rows(spark.read.parquet(dead_letter_dir)) == [(0, "down at try 3")]
    with pytest.raises(PythonException, match="Undeliverable"):
        deliver(df, send_with_failures, DeliveryConfig(max_rows=1, pause_seconds=0))
