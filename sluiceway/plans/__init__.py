"""Named jobs over the shop's tables, each with the SQL that states its result."""
