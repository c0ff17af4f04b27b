"""Column expressions and small DataFrame helpers shared by the operators. All of them run inside the JVM."""
