"""DataFrame -> DataFrame claims operators."""
