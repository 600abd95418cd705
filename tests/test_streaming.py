"""Streaming upsert: any arrival order, replays, and a stop and restart from the checkpoint
must end in the same keyed table as one full load of the whole capture."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from compare import duck_rows, spark_rows
from tidemark.jobs.common import spec_named
from tidemark.jobs.streams import stream_upsert_into
from tidemark.plans.store import KeyedStore
from tidemark.plans.sync import recover
from tidemark.streaming.upsert import StreamUpsert


CHANGES_SINCE_JUNE = """
WITH latest AS (
  SELECT * FROM contact_versions WHERE struct_extract(_id, 'oid') IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY struct_extract(_id, 'oid') ORDER BY captured_at DESC, updateTime DESC NULLS LAST) = 1
)
SELECT struct_extract(_id, 'oid') AS _record_key, op = 'd' AS is_deleted, name, userId, strftime(createTime AT TIME ZONE 'UTC', '%Y%m') AS dt,
       coalesce(strftime(createTime AT TIME ZONE 'UTC', '%Y%m'), 'default') AS _partition_path
FROM latest WHERE captured_at >= TIMESTAMPTZ '2024-06-01 00:00:00+00'
"""


def test_a_copy_can_follow_a_streamed_table(spark, small, tmp_path):
    source = os.path.join(small, "contact_versions.parquet")
    store = KeyedStore(spark, str(tmp_path / "table"), spec_named(spark, small, "user_contact"))
    earlier = F.col("captured_at") < F.expr("TIMESTAMP '2024-06-01 00:00:00 UTC'")
    copy = stream_upsert_into(spark, source, store, str(tmp_path / "first"), captured=earlier)
    copy = spark.createDataFrame(copy.collect(), copy.schema)
    last = store.last_finished()
    table = stream_upsert_into(spark, source, store, str(tmp_path / "second"), captured=~earlier)
    changes = store.changes_after(last)
    columns = ["_record_key", "is_deleted", "name", "userId", "dt", "_partition_path"]
    assert spark_rows(changes.select(*columns))[1] == duck_rows(small, CHANGES_SINCE_JUNE)[1]
    followed = copy.join(changes, "_record_key", "left_anti").unionByName(changes.where("NOT is_deleted").drop("is_deleted"))
    final = spark_rows(table)[1]
    assert spark_rows(followed.select(*table.columns))[1] == final
    # Recovery reads the change table; removed keys stay removed.
    again = KeyedStore(spark, store.base, store.spec)
    recover(again)
    assert spark_rows(again.current())[1] == final


def test_a_batch_repeated_after_its_commit_changes_nothing(spark, small, tmp_path):
    batch = spark.read.parquet(os.path.join(small, "contact_versions.parquet"))
    store = KeyedStore(spark, str(tmp_path / "table"), spec_named(spark, small, "user_contact"))
    stopped, resumed = StreamUpsert(store), StreamUpsert(store)
    stopped(batch, 0)
    before = spark_rows(store.current())[1]
    # As if the run had stopped between the commit and the note of what was seen.
    os.rename(stopped.seen_path, str(tmp_path / "lost"))
    resumed(batch, 0)
    assert spark_rows(store.current())[1] == before and os.path.exists(resumed.seen_path)
