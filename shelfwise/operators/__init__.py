"""Table operators that take and return DataFrames, independent of the storage layout."""
