"""Writers for the warehouse, incrementally maintained tables, CSV exports and file copies."""
