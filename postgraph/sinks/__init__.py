"""Writers for the tab-separated line layouts."""
