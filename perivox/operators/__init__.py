"""DataFrame -> DataFrame operators; column names and limits are parameters."""
