"""Column expressions that clean and classify single values. All of them run inside the JVM."""
