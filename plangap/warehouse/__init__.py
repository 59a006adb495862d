"""Build and maintain the warehouse tables: loads, sales feed ingestion, repairs and refreshes."""
