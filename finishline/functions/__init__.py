"""Column expressions. They run in the JVM and never raise on bad values, even in ANSI mode."""
