"""Bulk changes to stored tables, enforcing primary and foreign key constraints."""
