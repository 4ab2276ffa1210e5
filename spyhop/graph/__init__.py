"""Analytics on the trade graph, where nodes are wallets and edges are trades."""
