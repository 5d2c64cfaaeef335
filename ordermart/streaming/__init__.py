"""Structured Streaming versions of the loads and reports.

Sinks are append-only and keyed by micro-batch id: each attempt of a batch
writes into its own new folder and a commit marker is written last; readers
take committed attempts only.  Together with the query checkpoint this gives
exactly-once results across restarts without overwriting anything.
"""
