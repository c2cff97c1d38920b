"""DataFrame -> DataFrame operators: flattening, dedup, watermarks, windows,
running aggregates, sessions, joins, rankings and sketches."""
