"""Reading extracts, staging export rows, run folders and publishing."""
