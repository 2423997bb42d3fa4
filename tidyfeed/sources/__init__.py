"""Readers that turn landed payloads (pages, files, JSON responses, workbooks) into DataFrames."""
