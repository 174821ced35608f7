"""Predefined queries over a directory of Parquet tables, with one package per subject area.

Each query is a function in a ``queries`` module that takes ``(spark, data_dir)`` and returns a
DataFrame. Queries that write tables also accept an ``output_dir``, which defaults to the shared
scratch directory. Where a result can be specified exactly, a ``.sql`` file next to the module
provides an independent reference implementation; see ``definitions``.
"""
