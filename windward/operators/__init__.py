"""DataFrame-to-DataFrame operators: cleaning, periods, peers, master data."""
