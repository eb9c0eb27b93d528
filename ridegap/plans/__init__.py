"""Named analyses: each function takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` is a folder of input tables (see ``ridegap.sources.DataDir``). Some analyses
write shared intermediate tables to the checkpoint folder when called; callers decide what
to do with the result. Functions whose
analysis has a plain-SQL statement also expose it as a ``*_SQL`` constant, used by the
tests to check the Spark plan against an independent engine.
"""
