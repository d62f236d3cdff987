"""Plans: the warehouse layers and the jobs and reports built on them."""
