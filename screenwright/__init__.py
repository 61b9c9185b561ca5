"""screenwright: a Spark-native engine for screening bulk record files.

Client files land in a folder, are split into numbered records, screened
against a risk list, tracked per request and exported in sized batches.
Every step is a DataFrame -> DataFrame operator (``operators``), built from
column expressions (``functions``), fed by table, file and message readers
(``sources``), composed into whole jobs (``plans``) and run continuously as
Structured Streaming queries (``streaming``).
"""

__all__ = ["session"]
