"""Readers and writers for input tables, stored tables, JSON Lines logs, CSVs and workspaces."""
