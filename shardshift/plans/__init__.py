"""Batch planning and auditing of all migration runs in a fleet, based on its catalog export and logs."""
