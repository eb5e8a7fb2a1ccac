"""Column expressions: every function here returns a Spark ``Column``.

They run inside whole-stage code generation; none calls back into Python.
"""
