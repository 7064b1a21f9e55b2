"""Sources and sinks: landed feed snapshots, JSON Lines, schedule archives, tables."""
