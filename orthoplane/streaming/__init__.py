"""Structured Streaming versions of the counting, range, hull and closest-pair queries,
and a file-arrival ingest of point lines.

Every function starts a query from a streaming DataFrame and returns the running
``StreamingQuery``; results go to folders given by the caller, with a checkpoint folder
so a restart neither loses nor double-counts rows.
"""
