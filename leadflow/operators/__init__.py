"""DataFrame -> DataFrame operators over the lead tables."""
