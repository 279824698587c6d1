"""EDIFACT ORDERS parsing and reports on the inbox contents."""
