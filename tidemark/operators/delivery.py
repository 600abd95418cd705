"""Delivering request rows to an external store in bounded batches, one connection per
non-empty partition.

Each partition's rows are sorted by `seq` and cut into batches of at most `batch_size`. A
connection is opened when a partition's first batch is ready, so empty partitions open
none. Every batch yields a receipt: `batch_id`, `n_requests`, `min_seq`, `max_seq`.

The batch id is built from the batch's first and last `seq`, and the partition contents and
order are deterministic (hash partitioned by `seq`, then sorted), so a retried task delivers
the same batches under the same ids and a store that writes by id stays exactly-once.
"""

from __future__ import annotations

import hashlib
import sys
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.operators.mutations import distinct_requests

# Code of this module runs inside Python tasks; pickle it by value so workers need not have
# the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Largest number of requests sent in one call, as the replication tool's bulk writes do.
DEFAULT_BATCH_SIZE = 100_000
RECEIPT_SCHEMA = "batch_id string, n_requests bigint, min_seq bigint, max_seq bigint"


class ParquetFolderStore:
    """A store that receives each batch as one Parquet file named by its batch id.

    `folder` is any URI pyarrow can open (a shared file system, HDFS or an object store).
    Writing a batch again under the same id replaces the file, so redelivery is harmless.
    """

    def __init__(self, folder: str):
        folder = folder.rstrip("/")
        if folder.startswith("file:") and not folder.startswith("file://"):
            folder = "file://" + folder[len("file:"):]
        self.folder = folder

    def open(self) -> "ParquetFolderStore._Connection":
        return ParquetFolderStore._Connection(self.folder)

    class _Connection:
        def __init__(self, folder: str):
            from pyarrow import fs

            self.fs, self.root = fs.FileSystem.from_uri(folder)
            self.fs.create_dir(self.root, recursive=True)

        def write(self, batch: pa.Table, batch_id: str) -> None:
            import pyarrow.parquet as pq

            final = f"{self.root}/{batch_id}.parquet"
            partial = f"{self.root}/_{batch_id}.{uuid.uuid4().hex[:8]}.tmp"
            pq.write_table(batch, partial, filesystem=self.fs)
            self.fs.move(partial, final)

        def close(self) -> None:
            return None


def _batches(rows: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.Table]:
    pending: list[pa.RecordBatch] = []
    n = 0
    for rb in rows:
        offset = 0
        while offset < rb.num_rows:
            take = min(size - n, rb.num_rows - offset)
            pending.append(rb.slice(offset, take))
            n += take
            offset += take
            if n == size:
                yield pa.Table.from_batches(pending)
                pending, n = [], 0
    if n:
        yield pa.Table.from_batches(pending)


def deliver_batched(
    requests: DataFrame, store, batch_size: int = DEFAULT_BATCH_SIZE, seq: str = "seq"
) -> DataFrame:
    """Receipts of delivering each distinct request once to `store`, in bounded batches.

    `store.open()` returns a connection with `write(table, batch_id)` and `close()`; it must
    be picklable, since it runs inside the tasks. The receipts are lazy: each action on the
    result delivers again, so materialize them once (the ready-made job writes them).
    """
    if batch_size < 1:
        raise ValueError("batch_size must be positive")
    rows = distinct_requests(requests).sortWithinPartitions(seq)
    size = int(batch_size)

    def deliver(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conn = None
        try:
            for table in _batches(parts, size):
                seqs = table.column(seq)
                lo, hi = pa.compute.min(seqs).as_py(), pa.compute.max(seqs).as_py()
                batch_id = f"{lo:020d}-{hi:020d}"
                if conn is None:
                    conn = store.open()
                conn.write(table, batch_id)
                yield pa.RecordBatch.from_pydict(
                    {"batch_id": [batch_id], "n_requests": [table.num_rows], "min_seq": [lo], "max_seq": [hi]},
                    schema=pa.schema(
                        [("batch_id", pa.string()), ("n_requests", pa.int64()),
                         ("min_seq", pa.int64()), ("max_seq", pa.int64())]
                    ),
                )
        finally:
            if conn is not None:
                conn.close()

    return rows.mapInArrow(deliver, RECEIPT_SCHEMA)



def deliver_documents(documents: DataFrame, store, order: str, batch_size: int = DEFAULT_BATCH_SIZE) -> DataFrame:
    """Receipts (batch_id, n_documents) of delivering documents to `store`, as `deliver_batched`
    does with requests. `order` is a text, unique to each document.

    The number of partitions depends on the number of documents only, and each is sorted, so
    delivering the same documents again gives the same batches under the same ids."""
    parts = max(1, -(-documents.count() // batch_size))
    rows = documents.withColumn("_order", F.expr(order)).repartition(parts, "_order").sortWithinPartitions("_order")

    def deliver(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conn = None
        try:
            for table in _batches(batches, batch_size):
                keys = table.column("_order")
                batch_id = hashlib.sha1(f"{keys[0]} {keys[-1]}".encode()).hexdigest()
                conn = conn or store.open()
                conn.write(table.drop_columns("_order"), batch_id)
                yield pa.RecordBatch.from_pydict({"batch_id": [batch_id], "n_documents": [table.num_rows]})
        finally:
            if conn is not None:
                conn.close()

    return rows.mapInArrow(deliver, "batch_id string, n_documents bigint")
