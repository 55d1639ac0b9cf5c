"""Typed scans and table sinks."""

from __future__ import annotations

import tempfile

from pyspark.sql import types as T

from ledgerflow.sources.sinks import append_table, create_table_if_absent, path_exists, read_if_exists
from ledgerflow.sources.tables import SCHEMAS, read_table


def test_scans_use_declared_schemas(spark, sf01):
    for name, schema in SCHEMAS.items():
        df = read_table(spark, sf01, name)
        assert df.schema.simpleString() == schema.simpleString(), name


def test_distinct_read_collapses_copies(spark, odd):
    raw = read_table(spark, odd, "admissions")
    once = read_table(spark, odd, "admissions", distinct=True)
    assert once.count() == raw.select("admission_id").distinct().count() < raw.count()


def test_create_if_absent_then_append(spark):
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/log"
    schema = T.StructType([T.StructField("seq", T.LongType()), T.StructField("text", T.StringType())])
    assert read_if_exists(spark, path, schema).count() == 0
    create_table_if_absent(spark, path, schema)
    assert path_exists(spark, path)
    create_table_if_absent(spark, path, schema)
    append_table(spark.createDataFrame([(1, "a")], schema), path, schema)
    append_table(spark.createDataFrame([(2, None)], schema), path, schema)
    got = sorted(tuple(r) for r in read_if_exists(spark, path, schema).collect())
    assert got == [(1, "a"), (2, None)]
