"""The three joined extracts and the six reports built on them."""
