"""Entry points that run each analysis and job on a directory of Parquet inputs: `plan(spark, data_dir) -> DataFrame`.

Reports are returned sorted for display. Plans that write data use a new directory under `spark.checkpoint.dir`;
to choose the output path, call the job directly or use the CLI.
"""
