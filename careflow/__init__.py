"""careflow: Spark jobs over clinical-operations tables.

Join reports over patients, rooms, staff, diagnoses, medications and visits;
supervisor hierarchies; visit counts; table statistics; integrity checks;
test-visit generation; and a medication stock ledger with a change audit,
in batch or on Structured Streaming. Every operator is a function from
DataFrames to DataFrames; ``careflow.plans.jobs`` holds runnable jobs that
read a folder of Parquet tables.
"""

__version__ = "0.1.0"
