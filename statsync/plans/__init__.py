"""Runnable jobs.  Each public function takes (spark, tables_dir) and returns a DataFrame.

`tables_dir` is a folder holding the input tables as `<name>.parquet`.  Jobs
that write (stores, manifests, snapshots, cleaned tables) do so under a fresh
folder inside the session's shared checkpoint folder.
"""
