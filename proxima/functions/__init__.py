"""Column-level building blocks: text rules, geometry and grid cells."""
