"""Read the four exports and parse their raw lines into typed rows."""
