"""Analytical reports over the warehouse: wash trading, whales, wallets, prices and holdings."""
