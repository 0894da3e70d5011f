"""Jobs over a folder of tables: each reads the tables it needs and returns a DataFrame.

Every job takes (spark, tables_dir, ...) and reads `{tables_dir}/{name}.parquet`;
jobs that write take an output folder, defaulting to a new folder under the
session's shared checkpoint folder.
"""
