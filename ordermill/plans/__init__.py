"""Marts, audits, reports and models, implemented as DataFrame transformations.

Each has a corresponding ``run_*`` function that applies it to a folder of Parquet exports.
"""
