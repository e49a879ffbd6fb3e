"""Writers: table replacement, partition overwrite, raw table appends."""
