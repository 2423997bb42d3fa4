"""Stores: headed CSV folders, Parquet and JDBC tables, and folders of raw payload files."""
