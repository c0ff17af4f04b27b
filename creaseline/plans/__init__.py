"""The catalog of analyses that can be run by name, and the reports built from them."""
