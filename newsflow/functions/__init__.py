"""Article-level column expressions. All use built-in Spark functions, with no Python UDFs."""
