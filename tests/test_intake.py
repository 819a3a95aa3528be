"""CSV lines, surrogate keys, the line stream and repeated reads of a growing folder."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from basketlens.operators.ordering import sequence_number
from basketlens.operators.snapshot import current_snapshot, merge_extracts
from basketlens.plans import pipeline
from basketlens.sources.raw_csv import split_csv


def test_csv_fields_keep_their_places(spark):
    lines = {",a,b": ["", "a", "b"], 'a,"b,c",': ["a", "b,c", ""], '"say ""hi""",x': ['say "hi"', "x"], "": [""], ",": ["", ""]}
    rows = spark.createDataFrame([(k,) for k in lines], "line string").select("line", split_csv(F.col("line")).alias("f"))
    assert {r.line: r.f for r in rows.collect()} == lines


def test_sequence_numbers_are_gapless_over_many_partitions(spark):
    rows = spark.range(40_000).select((F.xxhash64("id")).alias("k")).repartition(13)
    numbered = sequence_number(rows, [F.col("k").asc()], "n", partitions=17)
    got = [r.k for r in numbered.orderBy("n").select("k").collect()]
    assert got == sorted(got)
    assert numbered.agg(F.min("n"), F.max("n"), F.countDistinct("n")).first()[:] == (1, 40_000, 40_000)


def test_new_extracts_are_seen_in_the_same_session(spark, data_root, scratch_dir):
    rows = spark.read.parquet(os.path.join(data_root, "sf0.001", "shopper_extract.parquet"))
    target = os.path.join(scratch_dir, "shopper_extract.parquet")
    for part, mode in ((rows.where("customer_id % 5 = 0"), "overwrite"), (rows.where("customer_id % 5 > 0"), "append")):
        part.write.mode(mode).parquet(target)
        pipeline.ready_rows(spark, scratch_dir).count()
        held = spark.read.parquet(target).select("customer_id").distinct().count()
        assert pipeline.current_rows(spark, scratch_dir).count() == held


def test_customer_table_takes_each_extract_once_and_resumes(spark, data_root, scratch_dir):
    rows = spark.read.parquet(os.path.join(data_root, "sf0.001", "shopper_extract.parquet"))
    table = os.path.join(scratch_dir, "customers")
    ids = sorted(r.extract_id for r in rows.select("extract_id").distinct().collect())
    assert len(ids) > 1
    late, rest = F.col("extract_id") == ids[0], F.col("extract_id") != ids[0]
    merge_extracts(rows.where(rest), table)
    # A run that stopped before its log entry leaves customers that no later run may read.
    rows.limit(3).write.parquet(os.path.join(table, "customers-stopped"))
    merge_extracts(rows.where(late), table)
    merged = merge_extracts(rows, table)
    expected = current_snapshot(rows)
    assert merged.exceptAll(expected).isEmpty() and expected.exceptAll(merged).isEmpty()
    log = spark.read.parquet(os.path.join(table, "processed_extracts"))
    assert sorted(r.extract_id for r in log.collect()) == ids
    assert log.agg(F.max("version")).first()[0] == 2
