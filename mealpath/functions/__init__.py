"""Native Column expressions shared by the operators; none is a Python UDF."""
