"""DataFrame -> DataFrame operators of curation, quality and reporting."""
