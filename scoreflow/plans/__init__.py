"""Jobs and reports composed from sources, operators, models and streams.

Most take a SparkSession and a ``source``: a catalog namespace or a directory of ``<table>.parquet``.
Jobs that write also take a ``target`` namespace, which defaults to a new namespace in the
cluster's shared directory. Each returns its result as a DataFrame. A module's ``JOBS`` lists the
functions exposed through the CLI.
"""
