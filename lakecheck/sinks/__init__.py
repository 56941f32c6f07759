"""Writers for lake tables: schema-checked appends, schema-merging appends, overwrites,
rebalanced partitioned writes, raw text landing and never-overwriting snapshots."""
