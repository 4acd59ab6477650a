"""Readers for raw line tables and text folders, and writers for delimited text reports."""

from tallyloom.sources.sinks import write_lines, write_report
from tallyloom.sources.tables import LINE_COLUMNS, LINE_SCHEMA, read_line_table
from tallyloom.sources.text import read_delimited, read_text_lines

__all__ = [
    "LINE_COLUMNS",
    "LINE_SCHEMA",
    "read_delimited",
    "read_line_table",
    "read_text_lines",
    "write_lines",
    "write_report",
]
