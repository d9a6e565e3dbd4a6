"""feedload: load and verify batch data feeds with PySpark.

Many feeds arrive packed in one JSON envelope table together with manifest
rows that declare what each batch holds.  The library reconciles what arrived
with what was declared, unpacks payloads into typed targets, loads them by one
of several modes (append, truncate, partition replacement, delete-and-insert,
compaction with a merge policy) and records every load in a ledger.

Layout:

* ``feedload.functions``  column expressions (JSON fields, byte lengths, text)
* ``feedload.operators``  DataFrame -> DataFrame operators
* ``feedload.sources``    table reading, CSV/JDBC I/O and the table store
* ``feedload.plans``      feed specs, the loader and the runnable jobs
* ``feedload.streaming``  Structured Streaming ingestion
"""

CONTROL_FEED = "_gp_exchange"
DECLARED = "GP_OUT"
AUDITED = "CH_IN"

__all__ = ["CONTROL_FEED", "DECLARED", "AUDITED"]
