"""Jobs for member status history and member-helper connections."""
