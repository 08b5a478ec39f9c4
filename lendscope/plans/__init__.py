"""Building blocks that keep plans parallel at scale: size checks, salting, ordering, iteration."""
