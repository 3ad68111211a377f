"""Library test suite. TEST_DATA_DIR must point to the directory containing the sf0.001 and sf0.01 datasets."""
