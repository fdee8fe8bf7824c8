"""Sales, failed-delivery and restock analytics for marketplace sellers, as Spark jobs."""
