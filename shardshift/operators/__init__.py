"""Generic DataFrame operators for any table with a compatible schema."""
