"""Built-in jobs and reports for an insurer's accounts, coverages and payments.

Each query takes `(spark, data_dir)`, returns a DataFrame and serves as a usage example for the
library. Input data is never modified: jobs write to a new directory under `spark.checkpoint.dir`.
Each module has a companion `*_sql.py` with equivalent DuckDB SQL that the tests compare against.
"""
