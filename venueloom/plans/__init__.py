"""Batch jobs: each reads its tables from `source_dir` and returns its result as a DataFrame.

Jobs that persist tables write them under `output_dir`, which defaults to a new subdirectory of the
shared output directory. Where a job's result can be expressed in plain SQL, the equivalent query
is stored alongside it under the same name.
"""
