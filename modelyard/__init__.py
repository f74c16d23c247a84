"""Spark jobs for the machine learning lifecycle on tabular data.

Covers loading, profiling, splitting, training, evaluation, tracking, versioning, serving, quality
gates and monitoring. Batch jobs are in ``modelyard.plans`` and streaming jobs are in
``modelyard.streaming``. Both are built from ``modelyard.operators``, which work on any DataFrame.
"""
