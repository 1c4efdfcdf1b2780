"""Readers for landed inputs: line tables, text files with line numbers, zip archives."""

from martkit.sources.archives import archive_errors, archive_members, expand_archives, member_lines
from martkit.sources.delimited import mark_headers, read_encoded_lines, read_typed_csv, split_fixed_width
from martkit.sources.lines import distinct_lines, read_lines, read_table, spread_lines

__all__ = [
    "archive_errors",
    "archive_members",
    "expand_archives",
    "member_lines",
    "mark_headers",
    "read_encoded_lines",
    "read_typed_csv",
    "split_fixed_width",
    "spread_lines",
    "distinct_lines",
    "read_lines",
    "read_table",
]
