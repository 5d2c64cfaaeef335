"""Warehouse builders, loads and reports."""
