"""DataFrame operators of the bronze, silver and gold layers and the monitoring reports.

Each operator takes and returns DataFrames and works on batch and streaming
input alike unless its docstring says otherwise.
"""
