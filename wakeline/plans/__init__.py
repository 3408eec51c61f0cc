"""End-to-end jobs composed from the operators.

Every public function named after a job takes ``(spark, data_dir)``, reads
the tables it needs from ``data_dir`` and returns a lazy DataFrame.
"""
