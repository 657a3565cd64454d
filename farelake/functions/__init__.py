"""Spark SQL expression builders. They take and return SQL strings, so expressions compose and run entirely in the JVM."""
