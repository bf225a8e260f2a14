"""Reading and appending the source log; creating and rewriting tables."""
