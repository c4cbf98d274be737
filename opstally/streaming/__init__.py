"""Streaming queries that update stored tables incrementally.

Each function takes streaming DataFrames and an output directory, starts a query and returns it
with its target table. The checkpoint is stored in ``_checkpoint`` under that directory, so a
restart resumes without losing or duplicating rows. Without a trigger ``interval`` such as
'1 minute', the query processes all available data and then stops.
"""
