"""Runnable jobs: each takes a session and the folder of input tables.

A job loads the tables it needs (``<folder>/<table>.parquet``), applies a plan
from ``chainprice.plans`` or ``chainprice.operators`` and returns the result
as a DataFrame. Jobs whose purpose is to store a table write it under the
session's work root and return the stored table as read back.
"""
