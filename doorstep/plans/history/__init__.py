"""Jobs that reconstruct visit history from the change log and related contacts and app taps."""
