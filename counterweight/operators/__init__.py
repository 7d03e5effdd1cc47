"""Generic DataFrame operators for tables with a key column and a label column."""
