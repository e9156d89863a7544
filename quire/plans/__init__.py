"""Entry points: each job reads the tables of one data folder and returns (or writes) its result.

Every function here takes ``(spark, data_dir)`` so it can be scheduled as is; the operators
they compose live in ``quire.operators`` and take DataFrames.
"""
