"""Clean, reconcile and load a messy film catalogue with PySpark.

Jobs live in ``cinecrate.plans`` (pages, metadata, ratings, movies, loads,
streams); reusable operators in ``cinecrate.operators``; readers and writers
in ``cinecrate.sources``; expressions in ``cinecrate.functions``; streaming
building blocks in ``cinecrate.streaming``. ``python -m cinecrate`` runs them
from the command line.
"""
