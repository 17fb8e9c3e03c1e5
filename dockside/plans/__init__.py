"""Runnable jobs. Each takes a SparkSession and the input table directory, and returns its result as a DataFrame.

Jobs that write output also take ``output_dir``. Rerunning with the same directory resumes from the existing output;
if it is omitted, the job writes to a new directory under ``spark.checkpoint.dir``.
"""
