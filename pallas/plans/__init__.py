"""End-to-end jobs: each takes a session and a folder of Parquet tables.

Modules: ``records`` (weather, measurements, songs), ``ngrams``,
``incidents``, ``payments`` (graph and memos), ``mail``, ``ratings`` and
``models`` (forecast, clustering, approximate jobs).  Each job's SQL
formulation, where SQL can state the result, sits beside it as a constant.
"""
