"""The jobs, one module per kind of record. Each job takes and returns DataFrames."""
