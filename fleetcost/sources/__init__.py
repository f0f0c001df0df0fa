"""Readers and writers: stored tables, ledger CSV files, workbooks, registries."""
