"""Generic DataFrame operators, independent of any data source or code list."""
