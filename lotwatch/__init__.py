"""Used-car marketplace analytics on Spark: listing lifecycle, price history,
segment reports and data-quality checks over daily snapshots of listings."""
