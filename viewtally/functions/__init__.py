"""Column expressions shared by every job. All are built-in Spark functions; none is a UDF."""
