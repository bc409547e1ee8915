"""Jobs: each reads its tables from a data folder and composes the operators.

Every job function takes ``(spark, data_dir)`` and returns a DataFrame; jobs that
keep a store (post store, quarantine, result tables) write it below the session's
shared checkpoint folder and return what they wrote.
"""
