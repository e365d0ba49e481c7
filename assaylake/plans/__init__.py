"""Jobs over the landed tables. Each public job takes ``(spark, base_dir)``, where ``base_dir`` holds
one Parquet file per table, and returns a DataFrame; the table-level steps they are built from take
and return DataFrames so they can be reused on other inputs."""
