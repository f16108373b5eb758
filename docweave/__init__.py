"""docweave: turn normalized film catalogue tables into nested search documents
on Spark, keep them current incrementally or from a change feed, validate raw
document batches, and search the documents with an English/Russian analyzer,
BM25 scoring, fuzzy and nested matching, and facets."""

__version__ = "0.1.0"
