"""Readers of landed tables, the topic, the province dictionary and the offset ledger."""
