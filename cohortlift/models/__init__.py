"""Statistical models, fitted either on small sufficient statistics aggregated in Spark or on all clients with MLlib."""
