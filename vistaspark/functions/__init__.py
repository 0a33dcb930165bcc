"""Column expressions, Arrow UDFs and the NumPy kernels they call."""
