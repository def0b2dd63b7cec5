"""Column expressions: text rules, clock rules and JSON rendering.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation; none calls back into Python.
"""
