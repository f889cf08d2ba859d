"""Column expressions. All use only built-in Spark functions and work with ANSI mode on or off."""
