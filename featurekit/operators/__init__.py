"""Generic DataFrame operators: time buckets and rolling windows, snapshots
and point-in-time joins, encoders, exploration, quality checks and join
helpers.  None of them knows about loans or contacts."""
