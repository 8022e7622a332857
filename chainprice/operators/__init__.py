"""DataFrame operators over link panels: alignment, resolution, grids, chaining."""
