"""Structured Streaming jobs.

Each job processes the files that have arrived since its last run with the same ``out_dir``, updates
its output tables and returns their contents. A run can safely be interrupted at any point.
"""
