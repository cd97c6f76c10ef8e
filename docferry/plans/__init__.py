"""Pre-run job planning: split points, balance reports, dry runs and estimates.

Everything in this package reads DataFrames and returns a report without modifying any table.
"""
