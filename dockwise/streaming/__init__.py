"""Incremental jobs on Structured Streaming.

The jobs set no watermark, because late rows must still be included, and keep no state on the
executors. State is stored in tables instead. State tables that grow with the history are
partitioned by day, and a batch reads only the partitions it affects. Batch processing is
idempotent, so restarts are safe.
"""
