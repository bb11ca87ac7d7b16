"""Batch jobs and reports. Each takes a SparkSession and a data directory, and returns a DataFrame.

Jobs that write also take `output_dir`, the workspace directory, which defaults to a new scratch directory. The
`sql` directory has plain DuckDB SQL reference queries for many jobs, which the tests compare results against.
"""
