"""Queries that clean, enrich and correct trips, with one row per trip."""
