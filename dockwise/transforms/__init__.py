"""Parse flat text records into typed rows and add derived indicators."""
