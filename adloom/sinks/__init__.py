"""Writers: delimited text, dated CSV reports, hour partitions and upserts."""
