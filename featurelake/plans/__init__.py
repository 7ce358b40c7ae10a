"""End-to-end jobs and reports over a table folder.

Every function here takes ``(spark, folder)`` - a SparkSession and the folder
holding the tables (``<folder>/<table>.parquet``) - and returns a DataFrame.
Jobs that store data write into a fresh folder under the session's shared
work folder and return what they stored.
"""
