"""The jobs, one function per query, each taking ``(spark, folder)`` with ``folder`` holding the tables."""
