"""Readers with explicit schemas: the log, accounts, request archives, legacy exports."""
