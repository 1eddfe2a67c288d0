"""Continuously maintained ledger and reports over landing rows."""
