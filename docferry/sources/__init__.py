"""Readers and writers for Parquet document tables and directories of JSON text files."""
