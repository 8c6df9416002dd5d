"""DataFrame -> DataFrame operators. No operator reads or writes storage."""
