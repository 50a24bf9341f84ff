"""Column expressions. All are composed of Spark built-in functions and run in the JVM."""
