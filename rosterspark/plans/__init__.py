"""Jobs over the hiring tables.

Every public function here takes ``(spark, data_dir, ...)``: ``data_dir`` is
the folder holding the delivered line tables and the stored tables as
``<name>.parquet``.  Functions return lazy DataFrames; jobs that write
(loads, refreshes, exports, the full run) write their snapshots under a state
folder and return what they wrote, read back.
"""
