"""Whole queries and jobs over a folder of stored tables.

Each function takes (spark, data_dir), reads the tables it needs from data_dir
and returns a lazy DataFrame; jobs also write their outputs under the session's
output folder (see paylens.plans.output).
"""
