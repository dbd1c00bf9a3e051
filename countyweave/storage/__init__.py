"""Storage layer: output tables, keyed tables and the shared scratch directory."""
