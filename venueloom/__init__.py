"""Spark jobs for a hotel chain's demand calendars, menus and meeting quotes."""

__version__ = "0.1.0"
