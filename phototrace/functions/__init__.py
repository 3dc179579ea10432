"""Column expressions and the small per-row kernels the operators use."""
