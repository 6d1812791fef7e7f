"""Generic DataFrame operators. They take column names and know nothing of particular tables."""
