"""Column-level helpers shared by the jobs: text comparison, loan predicates,
date arithmetic and the stock clamp algebra."""
