"""Readers for the feed, relayed lines, reports and lookup tables."""
from tagpulse.sources.tables import read_table
from tagpulse.sources.text import read_report_lines

__all__ = [ "read_report_lines", "read_table"]
