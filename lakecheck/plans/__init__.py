"""End-to-end jobs over a folder of tables.  Each job takes ``(spark, tables_folder)``
and returns a DataFrame; jobs that write use the session's shared workspace."""
