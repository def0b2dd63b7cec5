"""Continuous refresh of the published schedules."""
