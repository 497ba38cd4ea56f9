"""Export the tables of a database's latest snapshot."""
