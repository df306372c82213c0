"""Jobs that respond to meeting enquiries."""
