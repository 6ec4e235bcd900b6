"""Batch jobs that change stored tables: loads, merges and dashboard refreshes."""
