"""Readers of the portfolio, the delivery extract and the override log, and table writers."""
