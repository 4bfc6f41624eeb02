"""Column expressions and a lightweight HTML parser that runs in Python workers."""
