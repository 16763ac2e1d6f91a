"""Expression helpers: SQL builders for the JVM, and Arrow conversions for executor-side Python code."""
