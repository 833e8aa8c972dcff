"""Read-only ad hoc SQL queries and JSON exports of the store's tables."""
