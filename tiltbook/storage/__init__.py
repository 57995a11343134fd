"""Fault-tolerant, idempotent writes: an interrupted or rerun job never loses or duplicates rows."""
