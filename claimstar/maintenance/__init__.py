"""Jobs that update stored tables between full refreshes."""
