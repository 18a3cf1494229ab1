"""End-to-end jobs over a data folder.

Each public job takes ``(spark, data_dir)`` (plus optional parameters) and returns a DataFrame;
jobs that write tables or models put them below the session's shared work folder.
"""
