"""Composed jobs: the expense ledger, reports and whole batch runs."""
