"""Spending analysis on Spark: landed bank and card statement rows in,
labelled expense ledger, roll-ups and rule audits out."""
