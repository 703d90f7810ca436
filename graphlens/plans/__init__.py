"""Ready-made jobs over the project's tables, one function per job.

Each job takes a SparkSession and the folder holding the input tables and
returns a DataFrame.  Jobs that must survive a stop write their rounds and
results below ``spark.checkpoint.dir``, in a folder keyed by the job, its
parameters and the input files, so a rerun resumes where it stopped.
"""
