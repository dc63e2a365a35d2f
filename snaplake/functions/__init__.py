"""Column expressions. They read one row at a time, start no job and stay inside the JVM."""
