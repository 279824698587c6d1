"""Spark SQL expressions shared by the jobs. They run in the JVM; none of them is a UDF."""
