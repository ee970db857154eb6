"""End-to-end pipelines that read stored tables and produce a result.

There are two kinds of entry point:

* A *query* takes ``(spark, data_dir)``, reads the standard tables in that directory (see ``Catalog``) and returns
  a DataFrame. Any output is written to a new path under the session's shared directory.
* A *job* takes each input and output as a separate argument and returns a ``JobResult`` with its results and model.
  A query that writes data or trains a model runs a job on the standard tables.
"""
