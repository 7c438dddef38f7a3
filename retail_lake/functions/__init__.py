"""Column expressions shared by the operators.

Everything here builds a Spark ``Column`` from built-in functions, so it stays
inside whole-stage code generation; nothing runs Python per row.
"""
