"""Batch jobs that read the configured sources and write tables or files.

Each job has a ``run_*`` wrapper that runs it on a folder of Parquet exports against a new warehouse
in the shared scratch folder, and returns the stored output.
"""
