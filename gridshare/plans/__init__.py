"""Pipelines users run: staging, marts, serving, checks, loads and rebuilds.

Transform functions take and return DataFrames.  Job functions named
``run_<name>`` take ``(spark, data_dir)``, read the named tables of that
folder and return the job's result as a DataFrame.
"""

