"""Structured Streaming jobs over the arrival paths.

Each stream reads a table folder (or file) as a stream of parquet files and
hands every micro-batch to the same batch pipeline the batch jobs use,
through ``foreachBatch``. The checkpoint commits a batch only after its
writes finish; a batch that failed is replayed under the same batch id, and
every write is either keyed by that id (replaced on replay) or an
insert-if-absent on the reading key. So a stop and restart neither loses nor
doubles anything, and no watermark drops late readings: the stored table is
the dedup state, without any time limit.
"""
