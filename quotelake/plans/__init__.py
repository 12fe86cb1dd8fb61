"""Jobs: complete loads and reports over the quote tables of one folder.

Each job takes a SparkSession and the folder holding the tables and returns a
lazy DataFrame. Reports that DuckDB can state exactly carry their expected-rows SQL
beside the code (``*_SQL`` constants), written over views named like the tables.
"""
