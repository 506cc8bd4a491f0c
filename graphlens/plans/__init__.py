"""Whole jobs: each takes a session and the folder holding the graph tables.

Functions here read ``<data_dir>/<table>.parquet`` and return a DataFrame; jobs that
store results write them under a fresh folder (``out_dir``, or one chosen by
:mod:`graphlens.session`) and return the stored table.
"""
