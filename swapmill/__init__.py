"""Index, enrich, export and analyse decentralized-exchange swaps on Apache Spark."""
