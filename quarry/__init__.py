"""quarry: file ingest, relational reports, Bloom-filter screening and tabular
machine learning, written as Spark DataFrame jobs.

Modules:

* ``quarry.sources``   - readers and writers for text, TSV, CSV, Parquet,
  SequenceFile and TFRecord data.
* ``quarry.functions`` - column expressions (lenient casts, line splitting,
  bit masks, Bloom hashing) and small per-record helpers.
* ``quarry.operators`` - DataFrame-to-DataFrame operators: joins, grouped
  reports, Bloom filters, feature engineering and regression.
* ``quarry.plans``     - end-to-end batch jobs over a folder of tables.
* ``quarry.streaming`` - Structured Streaming versions of the ingest and
  report jobs.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming", "workspace"]
