"""Column expressions. All use built-in Spark functions and work with ANSI mode on or off."""
