"""Jobs: each reads landing tables from a folder and returns its result.

A job is a function ``(spark, root)``; the transforms it composes take and
return DataFrames, so they run unchanged on other inputs.
"""
