"""The directory of principals: department hierarchies, memberships and record validation."""
