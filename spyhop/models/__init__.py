"""Fitted models of wallets, collections and prices, each evaluated on held-out data."""
