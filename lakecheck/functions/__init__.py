"""Column-level helpers: safe column names, UTC offsets, date restamping, small
projections, type inference of text columns, and JVM-side literal frames."""
