"""Column-expression builders; every function returns a pyspark Column."""
