"""sparkprep: Spark jobs that prepare raw files and tables for analysis.

The package is organised by what a job does:

* ``functions`` -- column expressions (timestamp parsing and zone shifts,
  identifier clean-up, repeatable hashed random digits).
* ``operators`` -- DataFrame to DataFrame building blocks (series and grid
  generators, pivots, key joins, duplicate removal, keep-first-by-order).
* ``sources`` -- file and catalog input/output (CSV under bad-record
  policies, JSON, Parquet, load-once staging, named tables).
* ``streaming`` -- incremental ingestion of landed files with a stored schema,
  checkpoints, per-row source file, full refresh and reconciliation.
* ``plans`` -- the named jobs, each a function of ``(spark, data_dir)``.
"""

from sparkprep.session import prepare, scratch_dir, new_run_dir, table_path

__all__ = ["prepare", "scratch_dir", "new_run_dir", "table_path"]
