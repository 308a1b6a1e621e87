"""Readers and writers: Parquet tables, text, TSV, CSV, SequenceFile, TFRecord."""
