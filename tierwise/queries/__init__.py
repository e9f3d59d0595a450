"""Entry points for running each job on a directory of help desk tables.

Each public function takes `(spark, data_dir)` and returns a DataFrame. Jobs that write output use
a new directory under `spark.checkpoint.dir`; call the plans directly to set the output path. Where
a query can be expressed in SQL, a sibling `*_sql` module contains the DuckDB equivalent.
"""
