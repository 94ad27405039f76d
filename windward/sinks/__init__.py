"""Writers: date-partitioned tables and raw-format CSV shards."""
