"""Jobs over the raw tables, one function per result.

Each public job takes ``(spark, tables_dir)`` and returns a lazy DataFrame
reading ``<tables_dir>/<table>.parquet``; the DataFrame-level functions
beside them do the work and can be reused on streams or other inputs.
"""
