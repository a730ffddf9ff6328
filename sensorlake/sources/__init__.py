"""Inputs and outputs: table loading, file landing, workbook extraction, sinks."""
