"""DataFrame -> DataFrame operators of the sales-feed pipeline."""
