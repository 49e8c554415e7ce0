"""Warehouse build and maintenance jobs: models, snapshots, source checks and profiling."""
