"""Reconciliation of derived tables against their source event log.

A derived table, or *view*, materializes a filter and projection of the log. Rows from multiple
views are unioned into one DataFrame and identified by a ``view_name`` column.
"""
