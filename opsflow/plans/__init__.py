"""The jobs, by domain.

In each domain, ``jobs`` holds the entry points, which take a session and the folder of the input
tables. The other modules hold the logic, as functions from DataFrames to DataFrames.
"""
