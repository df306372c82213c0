"""Readers for tables, sheets and policy documents, and safe writers for job results."""
