"""Inventory and demand analytics on Spark: stream ingest of stock readings and sales
events, order loading, inventory policy, stock and demand figures, and a demand model."""
