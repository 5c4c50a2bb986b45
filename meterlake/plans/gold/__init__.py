"""Business reports over clean trips.

For additive measures, trips are aggregated by numeric id before labels are joined, so lookups and
window functions process only a few thousand rows regardless of the number of trips.
"""
