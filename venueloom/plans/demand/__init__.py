"""Jobs that stage event sheets, merge them into the events table and build the demand calendar."""
