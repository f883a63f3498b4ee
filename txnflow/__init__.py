"""txnflow: card-transaction ETL and reporting on Spark.

Decodes card transaction messages, validates and converts them to VND at a
daily USD rate, derives calendar features and error and fraud flags, stores
and compacts the results, and exports new rows incrementally to a reporting
endpoint.  Every transform is a ``DataFrame -> DataFrame`` function that runs
unchanged on batch and streaming DataFrames; I/O stays at the edges.
"""

__version__ = "0.1.0"
