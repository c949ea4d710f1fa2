"""End-to-end jobs. Each public job takes a SparkSession and the folder of the
input Parquet tables and returns the job's result as a DataFrame; jobs whose
result is a stored table also write it under a fresh workspace in the shared
folder."""
