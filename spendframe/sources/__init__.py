"""Readers: landed tables, exported CSV files and already labelled rows."""
