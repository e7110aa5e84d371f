"""Column expressions. All of them use only Spark built-in functions and run in the JVM."""
