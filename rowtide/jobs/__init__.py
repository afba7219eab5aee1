"""Job entry points that read inputs, update stored tables and report the results."""
