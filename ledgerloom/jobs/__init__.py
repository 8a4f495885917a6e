"""Load jobs. Each reads input tables and updates the warehouse in a single transaction."""
