"""Column expressions shared by operators and plans. All of them run inside the JVM."""
