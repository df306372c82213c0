"""Jobs that load, validate and compose menus."""
