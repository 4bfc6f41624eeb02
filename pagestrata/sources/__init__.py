"""Readers for the input tables and writers for stores, exports and reports."""
