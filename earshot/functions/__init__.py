"""Column expressions shared by the operators. All are built-ins and stay in the JVM."""
