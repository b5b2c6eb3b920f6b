"""Spark SQL expression builders. All expressions run in the JVM; there are no UDFs."""
