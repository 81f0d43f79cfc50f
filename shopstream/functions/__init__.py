"""Column expressions for shop event fields. All of them run inside the JVM."""
