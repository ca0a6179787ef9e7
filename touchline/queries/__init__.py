"""Entry points that expose every table and job as `query(spark, source)`, using production settings.

`source` is either a directory with one `<table>.parquet` per input table or a `Warehouse`, and is
read-only. Queries that persist tables write to a new directory under `spark.checkpoint.dir`; to
choose the output directory, call the job in `touchline.plans` directly. Each package also contains
`.sql` files that define the same results in plain DuckDB SQL. These are reference implementations
for the tests and are not used at runtime.
"""
