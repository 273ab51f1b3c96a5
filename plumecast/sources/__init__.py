"""Readers that load stored tables and raw files into typed DataFrames."""
