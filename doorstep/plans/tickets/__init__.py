"""Jobs that process support tickets, which are stored as a history of field values."""
