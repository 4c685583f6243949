"""Named jobs: each reads the raw tables from a folder and returns a DataFrame.

Every job has the signature ``job(spark, folder)`` where ``folder`` holds
``login_attempts.parquet``, ``asn_registry.parquet`` and ``text_lines.parquet``.
Jobs that write files put them in a new folder under the shared checkpoint
folder (``session.job_folder``) and return what they wrote, read back.
Where a job's result can be stated in SQL, the module beside it holds that
statement as a constant (``*_SQL``) for DuckDB over views of the same names.
"""
