"""Jobs: each reads named tables from a base folder, runs operators and
returns the result DataFrame (writing to its target where the job has one).

Every job has the signature ``job(spark, base_dir, ...)``; keyword
arguments carry the reference time and report parameters.
"""
