"""Library tests. Sample ledgers are read from the directory specified by TEST_DATA_DIR."""
