"""Streaming jobs that incrementally update tables from a directory of incoming Parquet files.

Each function stores its tables and checkpoints under one ``target`` directory. When rerun with the same target,
it processes only new files, and an interruption at any point neither loses nor duplicates rows.

There are no watermarks: a notification is counted no matter how late it arrives. State is kept per series and week,
so it grows with the number of weeks and locations, not with the number of rows.
"""
