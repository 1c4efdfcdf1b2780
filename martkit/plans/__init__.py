"""Stored tables: namespaces, create-once, replace, append by unseen key, merge, exports."""

from martkit.plans.tables import TableStore, export_file

__all__ = ["TableStore", "export_file"]
