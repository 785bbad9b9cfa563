"""End-to-end jobs.

Each public function here takes ``(spark, root)``, where ``root`` is the folder
holding the input tables, and returns the job's result DataFrame.  The jobs
are thin: they read tables, wire operators together and leave execution to
Spark.
"""
