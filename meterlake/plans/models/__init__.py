"""Modelling queries for tariffs, durations, payment types, demand, zone clustering and anomaly detection."""
