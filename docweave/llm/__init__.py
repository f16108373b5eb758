"""Training-data operators: search, deduplication, filtering, mixing and storage of documents."""
