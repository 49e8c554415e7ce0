"""Jobs on the current state of visits."""
