"""Readers for the input files and tables, and the Parquet tables that the jobs maintain."""
