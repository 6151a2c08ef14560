"""DataFrame operators: cleansing, keys, joins, aggregations, rankings, checks, sketches."""
