"""Reading stored tables and feeds; writing feeds, snapshots and table versions."""
