"""Column expressions: time, grids, geometry, stored values and names."""
