"""Operators that prepare text for training language models.

Each module holds one operator, as a function from DataFrame to DataFrame or
from Column to Column; :mod:`pallas.llm.jobs` applies them to a folder of
tables.  Python functions that run inside tasks are referenced by name, so a
cluster needs this package on its workers (``--py-files``).
"""
