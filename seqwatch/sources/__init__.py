"""Readers for the access tables, the change log and its live topic."""

from seqwatch.sources.tables import read_table, swipe_history, change_log, doors, events

__all__ = ["read_table", "swipe_history", "change_log", "doors", "events"]
