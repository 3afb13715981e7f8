"""Continuous jobs on Structured Streaming.

Sources are Parquet folders read with a fixed schema.  Sinks are
``foreachBatch`` writers into tables partitioned by the stream and its
micro-batch, with dynamic partition overwrite: a micro-batch that is replayed
after a failure rewrites its own partitions, and no other stream's, so restarts
and new checkpoints neither lose nor duplicate rows.

Where a job appends records, a replayed one is recognised in the output table,
of which only the days in the batch are read.  Where it keeps running counts,
the keys it has seen stay in the state store (RocksDB by default here).  Either
way no record is dropped for arriving late.
"""
