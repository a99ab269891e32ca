"""Readers that load tables, CSV exports and event logs into the interactions schema."""
