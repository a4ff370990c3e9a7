"""Column expressions shared by the transforms (all JVM-side built-ins)."""
