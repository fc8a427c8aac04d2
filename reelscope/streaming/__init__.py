"""Structured Streaming jobs that keep stored tables up to date.

The final tables are unaffected by late, duplicate or out-of-order rows, or by stopping and restarting
a job at any point.
"""
