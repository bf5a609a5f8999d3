"""hourlake: Spark jobs for hourly archives of code-hosting activity events.

Hourly gzip JSON-lines archives are landed in a date-partitioned lake,
flattened into a typed events table, kept free of duplicate ids through keyed
upserts, and reported on (repository engagement, activity by hour of day).
"""
