"""Merging uploads into stored tables, and joins on keys that are often missing."""

from __future__ import annotations

import glob
import os

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from roomledger.operators.latest import latest_per_key, upsert_latest
from roomledger.operators.relations import refers
from roomledger.plans import uploads
from roomledger.sources.keyed_tables import bucket_folders, latest_version, merge_keyed, read_keyed


@pytest.mark.parametrize("table", ["room_uploads", "student_uploads"])
def test_merging_in_batches_and_again_changes_nothing(spark, scratch, table):
    log = spark.read.parquet(f"{data_dir('odd')}/{table}.parquet").drop("file_name", "file_pos", "loaded_at")
    want = sorted(map(tuple, latest_per_key(log, "id", "upload_seq").collect()), key=repr)
    path = f"{scratch}/{table}"
    # Batches overlap in time, and one is merged twice.
    for part in (2, 0, 0, 1):
        upsert_latest(spark, log.filter(f"upload_seq % 3 = {part}"), path, "id", "upload_seq")
    assert sorted(map(tuple, read_keyed(spark, path).collect()), key=repr) == want


def stored_files(path):
    """Every data file with the time it was written."""
    return {p: os.stat(p).st_mtime_ns for p in glob.glob(f"{path}/data/**/part-*", recursive=True)}


def test_merging_one_record_rewrites_one_bucket(spark, scratch):
    log = spark.range(1000).selectExpr("id", "id as upload_seq", "'old' as name")
    upsert_latest(spark, log, scratch, "id", "upload_seq", buckets=6)
    before, (_, folders) = stored_files(scratch), bucket_folders(spark, scratch, 0)
    new = spark.createDataFrame([(7, 5000, "new"), (None, 5001, "no id")], "id long, upload_seq long, name string")
    table = upsert_latest(spark, new, scratch, "id", "upload_seq")
    assert table.count() == 1000 and [r.id for r in table.filter("name = 'new'").collect()] == [7]
    _, now = bucket_folders(spark, scratch, 1)
    assert len(folders) == 6 and sum(folders[b] != now[b] for b in folders) == 1
    after = stored_files(scratch)
    assert {p: after[p] for p in before} == before
    # Nothing new to merge writes no version.
    upsert_latest(spark, new.filter("id is null"), scratch, "id", "upload_seq")
    assert latest_version(spark, scratch) == 1


def test_a_stopped_merge_leaves_the_old_version(spark, scratch):
    log = spark.range(100).selectExpr("id", "id as upload_seq")
    upsert_latest(spark, log, scratch, "id", "upload_seq")

    def fails(stored, new):
        return stored.unionByName(new).withColumn("upload_seq", F.expr("if(id = 99, raise_error('stopped'), upload_seq)"))

    with pytest.raises(Exception, match="stopped"):
        merge_keyed(spark, scratch, log, "id", fails)
    assert latest_version(spark, scratch) == 0
    assert sorted(map(tuple, read_keyed(spark, scratch).collect())) == [(i, i) for i in range(100)]
    table = upsert_latest(spark, log.selectExpr("id", "upload_seq + 1 as upload_seq"), scratch, "id", "upload_seq")
    assert sorted(map(tuple, table.collect())) == [(i, i + 1) for i in range(100)]
    # The version before stays readable.
    assert sorted(map(tuple, read_keyed(spark, scratch, 0).collect())) == [(i, i) for i in range(100)]


def test_a_table_without_rows_can_be_merged_into(spark, scratch):
    assert read_keyed(spark, scratch) is None
    log = spark.range(3).selectExpr("id", "id as upload_seq")
    assert upsert_latest(spark, log.limit(0), scratch, "id", "upload_seq").count() == 0
    assert upsert_latest(spark, log, scratch, "id", "upload_seq").count() == 3


def test_ids_already_stored_break_the_primary_key(spark, scratch):
    # Made-up uploads: id 1 is stored already, id 2 is sent twice.
    sent = spark.createDataFrame([("f", 1), ("f", 2), ("f", 2), ("f", None), ("g", 3)], "file_name string, id long")
    sent.write.parquet(f"{scratch}/student_uploads.parquet")
    got = {tuple(r) for r in uploads.check_primary_key(spark, scratch, stored_ids=[1, 7]).collect()}
    assert got == {("f", 1, "stored", 1), ("f", 2, "duplicate", 2), ("f", None, "null", 1)}


def test_rows_without_a_key_are_spread_over_a_left_join(spark):
    """Made-up rows: nine in ten refer to nothing."""
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        child = spark.range(4000).selectExpr("id", "if(id % 10 = 0, id % 7, null) as room")
        parent = spark.range(5).withColumnRenamed("id", "number")
        joined = child.join(parent, refers(child["room"], parent["number"], child["id"]), "left")
        got = joined.withColumn("task", F.spark_partition_id()).toPandas()
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert len(got) == 4000
    matched = got["room"].isin(range(5))
    assert got.loc[matched, "number"].eq(got.loc[matched, "room"]).all() and got.loc[~matched, "number"].isna().all()
    assert got.loc[got["room"].isna(), "task"].value_counts().max() < 1000
