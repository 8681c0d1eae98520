"""Jobs of each domain, composed from the sources, functions and operators.

Every module offers pure transforms over DataFrames (the job logic). The
domain modules add, for each job, a ``<name>_job(spark, root)`` entry that
reads the input tables from a folder of Parquet tables and runs it; the
library and ledger modules take their tables as DataFrames, and
``film.pipeline`` runs the film lake end to end from landed files.
"""
