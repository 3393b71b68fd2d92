"""Generic DataFrame operators: ranking, label explosion, prefix sums, keyed upserts and labelling."""
