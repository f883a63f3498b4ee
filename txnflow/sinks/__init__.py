"""Writers: versioned tables, batch CSV files, snapshots, topics and HTTP."""
