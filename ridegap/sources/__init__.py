"""Typed readers and writers for trips, zones, timetables and results."""

from ridegap.sources.tables import DataDir

__all__ = ["DataDir"]
