"""DataFrame -> DataFrame building blocks: cleansing, joins, history, checks, sketches and models."""
