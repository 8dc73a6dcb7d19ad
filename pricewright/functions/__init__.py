"""Column expressions. Nothing here runs a job, and nothing leaves the JVM."""
