"""Reading input tables and storing results, snapshots and intermediate tables."""
