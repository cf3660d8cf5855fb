"""Readers for the raw tables, API payloads, CSV exports and source databases."""
