"""NFT market analytics on Spark: trade ingest, wash-trade detection, whale rankings, holdings."""

__version__ = "0.1.0"
